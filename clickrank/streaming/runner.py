"""Run file-source streaming queries that write to tables partitioned by batch ID.

On restart, Spark replays the last uncommitted batch with the same files and batch ID. Handlers read
tables as they were before that batch and write each table once under its ID, so a replay completes
any missing writes without creating duplicates.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from clickrank.core import scratch

# Keep streaming state on disk instead of on the heap, and checkpoint only each batch's changes.
_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def source_options(files_per_batch: int | None) -> dict:
    """Return options for a file source that monitors a directory recursively."""
    rate_limit = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    # By default Spark ignores files over a week older than the newest. Raise the limit so late files are processed.
    return {"recursiveFileLookup": True, "maxFileAge": "36500d", **rate_limit}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any RocksDB settings not already set on the session, so a query can copy them at startup."""
    with _query_start_lock:
        unset_keys = [
            key for key in _ROCKSDB_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_CONFIG[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output: str,
    follow: bool,
    mode: str = "append",
) -> None:
    """Call `batch_handler` with each micro-batch and its ID until all available input is processed.

    With `follow`, the query runs indefinitely. State is kept in RocksDB unless the session configures another provider.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch evaluates its stateful operators exactly once. Reading it back in the outer
        # session restores adaptive query execution, which Spark disables for stateful streams.
        with scratch.scope():
            batch_handler(scratch.materialize(batch_df, spark), batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    with _use_rocksdb_state_store(spark):
        query = (
            (writer if follow else writer.trigger(availableNow=True))
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
