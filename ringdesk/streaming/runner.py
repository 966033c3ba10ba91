"""Read incoming files as a stream and apply each micro-batch to stored tables exactly once.

No job uses a watermark: rows arrive up to a week late, a faulty clock can produce a timestamp in
any year, and none of these rows may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringdesk.sources.csv_files import CSV_OPTIONS
from ringdesk.sources.schemas import Schema, to_ddl
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import TableStore

BYTES_PER_BATCH = 64 * 2**30
# By default, Spark silently skips files more than a week older than the newest one it has seen.
# This age exceeds any file system timestamp, which effectively disables the limit.
MAX_FILE_AGE = "1000000d"

# State is never evicted, so it needs a disk-backed store and changelog checkpointing.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def read_feed(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read files arriving in `path` as a stream, processing any backlog in bounded batches."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=MAX_FILE_AGE
    )
    format_options = CSV_OPTIONS if file_format == "csv" else {}
    return reader.load(path, file_format, to_ddl(schema), **format_options)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the job's tables.

    `state_mode` is the output mode for a stateful stream, or None for a stateless one.
    """

    rows: DataFrame
    apply: Callable[[TableStore, DataFrame], object]
    state_mode: str | None = None

    def start(
        self, store_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job, storing its tables and checkpoint under `store_path`.

        With a `trigger_interval`, such as "1 minute", the query runs until stopped. Otherwise, it
        processes all available files and then stops.
        """
        spark = self.rows.sparkSession
        aqe_conf = {AQE_ENABLED_KEY: spark.conf.get(AQE_ENABLED_KEY)}

        def process_batch_once(batch: DataFrame, batch_id: int) -> None:
            if self.state_mode:
                # Stateful operators must run exactly once per batch, even if it is then skipped.
                batch = materialize(batch)
            store = TableStore(batch.sparkSession, store_path)
            if batch_id > store.notes.get("stream_batch", -1):
                # Spark disables AQE for streams; restore the setting for these batch queries.
                with _override_conf(batch.sparkSession, aqe_conf):
                    self.apply(store, batch)
                store.notes["stream_batch"] = batch_id
                store.commit()

        writer = (
            self.rows.writeStream.outputMode(self.state_mode or "append")
            .option("checkpointLocation", f"{store_path}/stream_checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(process_batch_once)
        )
        with _override_conf(spark, STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, store: TableStore) -> TableStore:
        """Process the files that have arrived since the last run and return the refreshed store."""
        self.start(store.folder).awaitTermination()
        return store.reopen()


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
