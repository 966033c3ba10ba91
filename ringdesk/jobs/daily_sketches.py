"""Estimate distinct calls and agents over any date range from daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import to_local_date
from ringdesk.functions.columns import alias_columns
from ringdesk.sources.schemas import PICKUP_TIME_COL
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import Table, TableStore

# HyperLogLog with 2**15 registers: 32 KiB per sketch and a standard error of about 0.6%.
REGISTER_BITS = 15

DAILY_SKETCHES = Table(
    "daily_sketches",
    {
        "pickup_date": "date",
        "row_count": "bigint",
        "calls": "binary",
        "agents": "binary",
    },
    filed_by="pickup_date",
)


def write_daily_sketches(store: TableStore, processed: DataFrame) -> None:
    """Write sketches for each pickup date in `processed`, overwriting that date's partition."""

    def build_sketch(name: str) -> Column:
        # Hash values first because `hll_sketch_agg` ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), REGISTER_BITS
        )

    daily_sketches = materialize(
        processed.dropna(subset=PICKUP_TIME_COL)
        .groupBy(to_local_date(PICKUP_TIME_COL).alias("pickup_date"))
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                calls=build_sketch("call_id"),
                agents=build_sketch("agent_id"),
            )
        )
    )
    store.replace(
        DAILY_SKETCHES, daily_sketches, DAILY_SKETCHES.days_of(daily_sketches)
    )
    store.commit()


def estimate_rolling_distinct_counts(
    store: TableStore, window_days: int = 7
) -> DataFrame:
    """Estimate distinct calls and agents for each stored date and the `window_days` ending on it."""
    is_current_day = F.col("age") == 0

    def estimate_distinct(sketches: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketches))

    sketch_cols = ("calls", "agents")
    return (
        store.read(DAILY_SKETCHES)
        .withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy(F.date_add("pickup_date", "age").alias("pickup_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("row_count"))).alias("row_count"),
            *(
                estimate_distinct(F.when(is_current_day, F.col(name))).alias(
                    f"{name}_1d"
                )
                for name in sketch_cols
            ),
            *(
                estimate_distinct(F.col(name)).alias(f"{name}_{window_days}d")
                for name in sketch_cols
            ),
        )
        .dropna(subset="row_count")
    )
