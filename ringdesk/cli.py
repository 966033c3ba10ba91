"""Run the call-centre jobs and queries from the command line."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringdesk.analytics.agents import build_leaderboards
from ringdesk.functions.clock import DEFAULT_EPOCH_RULE, EpochRule
from ringdesk.functions.scores import DEFAULT_WEIGHTS, Weights
from ringdesk.jobs import corrections, insights, processed_table, score_history
from ringdesk.jobs.enrich import run_enrich_job
from ringdesk.jobs.session_table import merge_activity
from ringdesk.plans.catalog import QUERIES
from ringdesk.processing.cleaning import clean_calls
from ringdesk.session import build_session
from ringdesk.sources import schemas
from ringdesk.sources.store import TableStore, day_name
from ringdesk.sources.tables import FORMATS, read_log, write_table

# Maps each incrementally updated table to its (initial load, batch merge) functions.
UPDATE_HANDLERS = {
    "current": (corrections.load_current_calls, corrections.merge_updates),
    "history": (corrections.load_history, corrections.extend_history),
    "traffic": (corrections.load_traffic, corrections.adjust_traffic),
}

# Query-specific parameters, exposed as options of the `query` command.
QUERY_OPTIONS = {
    "period": {"type": date.fromisoformat, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "models learn from what came before",
    },
    "share": {"type": float, "help": "of the calls that must be answered in time"},
    "seconds": {
        "type": int,
        "help": "the target wait, or the longest time between related calls",
    },
    "metres": {"type": float, "help": "the longest distance between related calls"},
    "shift_hours": {"type": int, "help": "the length of a shift in a rota"},
    "size": {"type": int, "help": "of a sample"},
    "seed": {"type": int, "help": "of a sample"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the session configured by `spark-submit`, or else a local session."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(), args)


def _run_enrich(spark: SparkSession, args: Namespace) -> None:
    """Turn the raw call and activity logs into the processed call table and its reports."""
    result = run_enrich_job(
        spark,
        args.calls,
        args.activity,
        args.output,
        input_format=args.format,
        output_format=args.output_format,
        file_name=args.file_name,
        gzip=args.gzip,
        rule=_build_epoch_rule(args),
        distinct_agents=args.distinct_agents,
    )
    result.stage_counts.show(truncate=False)
    result.unassigned_summary.show(truncate=False)


def _run_busy_hours(spark: SparkSession, args: Namespace) -> None:
    """Write the load per agent, by hour and by day, from a processed call table."""
    load = insights.run_busy_hours_job(
        spark, args.processed, args.output, input_format=args.format
    )
    load.filter("grain = 'day'").drop("grain", "period_start", "pickup_hour").show(
        truncate=False
    )


def _run_agent_performance(spark: SparkSession, args: Namespace) -> None:
    """Write the agents' scores, ranks and leaderboards from a processed call table."""
    performance = insights.run_agent_performance_job(
        spark,
        args.processed,
        args.output,
        Weights(*args.weights),
        input_format=args.format,
    )
    build_leaderboards(performance, 10).orderBy("board", "place").show(truncate=False)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the processed table for a range of pickup dates, skipping up-to-date partitions."""
    store = TableStore(spark, args.store)
    calls = _load_clean_calls(spark, args)
    activity = read_log(spark, args.activity, schemas.AGENT_ACTIVITY, args.format)
    if processed_table.list_processed_days(store):
        processed_table.refresh(
            store, calls, activity, days_per_step=args.days_per_step
        )
    else:
        merge_activity(store, activity)
    processed_table.backfill(
        store, calls, args.first, args.last, days_per_step=args.days_per_step
    )
    processed_table.compute_control_totals(store).orderBy(
        "pickup_date", ascending=False
    ).show()


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving activity into a backfilled store and reprocess the affected dates."""
    late_activity = read_log(
        spark, args.late_activity, schemas.AGENT_ACTIVITY, args.format
    )
    store = _open_backfilled_store(spark, args)
    calls = _load_clean_calls(spark, args)
    reprocessed_days = processed_table.refresh(
        store, calls, late_activity, days_per_step=args.days_per_step
    )
    print("dates redone:", ", ".join(map(day_name, reprocessed_days)) or "none")


def _run_score_history(spark: SparkSession, args: Namespace) -> None:
    """Extend the agent score history with a date range from a backfilled store."""
    store = _open_backfilled_store(spark, args)
    table = processed_table.PROCESSED
    days = [day for day in store.days(table) if day and args.first <= day <= args.last]
    score_history.extend_score_history(
        store, store.read(table, days), Weights(*args.weights)
    )


def _run_merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of call updates into a table, initializing it from the log on the first run."""
    initialize_table, merge_batch = UPDATE_HANDLERS[args.table]
    store = TableStore(spark, args.store)
    if not store.version:
        store.notes["updated_table"] = args.table
        initialize_table(
            store, read_log(spark, args.calls, schemas.CALL_LOG, args.format)
        )
    elif store.notes.get("updated_table") != args.table:
        raise SystemExit(f"{args.store} belongs to another job")
    merge_batch(store, read_log(spark, args.updates, schemas.CALL_UPDATES, args.format))


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query, job or stream shown by `list`, and display or write its result."""
    query = QUERIES[args.name]
    query_kwargs = {
        "store_dir": args.store,
        **{name: getattr(args, name) for name in QUERY_OPTIONS},
    }
    query_kwargs = {
        name: value for name, value in query_kwargs.items() if value is not None
    }
    if (
        unknown_params := query_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} has no parameter {', '.join(sorted(unknown_params))}"
        )
    result = query(spark, args.data, **query_kwargs)
    if args.output:
        write_table(result, f"{args.output}/{args.name}", args.output_format)
    else:
        result.show(truncate=False)


def _build_epoch_rule(args: Namespace) -> EpochRule:
    return EpochRule(args.utc_offset, args.millisecond_threshold)


def _load_clean_calls(spark: SparkSession, args: Namespace) -> DataFrame:
    return clean_calls(
        read_log(spark, args.calls, schemas.CALL_LOG, args.format),
        _build_epoch_rule(args),
    )


def _open_backfilled_store(spark: SparkSession, args: Namespace) -> TableStore:
    store = TableStore(spark, args.store)
    if not processed_table.list_processed_days(store):
        raise SystemExit(f"nothing has been backfilled under {args.store}")
    return store


def _build_parser() -> ArgumentParser:
    input_opts, output_opts, epoch_opts, date_opts, batch_opts, weight_opts = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    input_opts.add_argument(
        "--format", choices=FORMATS, default="csv", help="of input (default: csv)"
    )
    output_opts.add_argument(
        "--output-format", choices=FORMATS, default="csv", help="default: csv"
    )
    epoch_opts.add_argument(
        "--utc-offset",
        type=float,
        default=DEFAULT_EPOCH_RULE.utc_offset_hours,
        help="hours from UTC to local time (default: %(default)s)",
    )
    epoch_opts.add_argument(
        "--millisecond-threshold",
        type=float,
        default=DEFAULT_EPOCH_RULE.millisecond_threshold,
        help="epochs above this are milliseconds (default: %(default)g)",
    )
    date_opts.add_argument(
        "--first", type=date.fromisoformat, default=date.min, metavar="YYYY-MM-DD"
    )
    date_opts.add_argument(
        "--last", type=date.fromisoformat, default=date.max, metavar="YYYY-MM-DD"
    )
    batch_opts.add_argument(
        "--days-per-step",
        type=int,
        default=processed_table.DAYS_PER_BATCH,
        help="dates per commit",
    )
    weight_opts.add_argument(
        "--weights",
        type=float,
        nargs=3,
        default=DEFAULT_WEIGHTS,
        metavar=Weights._fields,
    )

    parser = ArgumentParser(prog="ringdesk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, path_args: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return subparser

    enrich_parser = add_command(
        "enrich",
        _run_enrich,
        "calls activity output",
        input_opts,
        output_opts,
        epoch_opts,
    )
    enrich_parser.add_argument(
        "--file-name", help="write one CSV file of this name (small extracts)"
    )
    enrich_parser.add_argument(
        "--gzip", action="store_true", help="compress the table's CSV part files"
    )
    enrich_parser.add_argument(
        "--distinct-agents", action="store_true", help="count people, not sessions"
    )
    add_command("busy-hours", _run_busy_hours, "processed output", input_opts)
    add_command(
        "agent-performance",
        _run_agent_performance,
        "processed output",
        input_opts,
        weight_opts,
    )
    add_command(
        "backfill",
        _run_backfill,
        "calls activity store",
        input_opts,
        epoch_opts,
        date_opts,
        batch_opts,
    )
    add_command(
        "refresh",
        _run_refresh,
        "calls late-activity store",
        input_opts,
        epoch_opts,
        batch_opts,
    )
    add_command("score-history", _run_score_history, "store", date_opts, weight_opts)
    merge_parser = add_command(
        "merge-updates", _run_merge_updates, "calls updates store", input_opts
    )
    merge_parser.add_argument("table", choices=UPDATE_HANDLERS)
    query_parser = add_command("query", _run_query, "data", output_opts)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--output", metavar="PATH", help="write the result to PATH/NAME"
    )
    query_parser.add_argument(
        "--store", metavar="PATH", help="keep its tables here, and resume from them"
    )
    for name, settings in QUERY_OPTIONS.items():
        query_parser.add_argument(f"--{name.replace('_', '-')}", **settings)
    subparsers.add_parser("list", help="Name and describe all queries.")
    return parser
