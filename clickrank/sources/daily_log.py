"""Deduplicated read log table, partitioned by day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from clickrank.core import storage
from clickrank.core.joins import union_by_name
from clickrank.functions.times import read_day
from clickrank.sources import tables
from clickrank.sources.incremental import AppendTable

_SCHEMA = (
    "user_id bigint, news_id bigint, read_time bigint, read_day date, line_no bigint"
)
_READ_KEY = ["user_id", "news_id", "read_time", "read_day"]


def _collect_partition_days(df: DataFrame) -> list[date]:
    """Collect the distinct days for partition pruning. The result is small: at most one value per calendar day."""
    return [row.read_day for row in df.select("read_day").distinct().collect()]


class DailyLog:
    """Merges batches of reads into daily partitions, accepting out-of-order and arbitrarily late data.

    Overwriting a partition is not atomic, so the new contents go to a write-ahead journal first. The next
    merge uses it to complete an interrupted overwrite. Only the latest journal batch is ever read again;
    retention cleanup may expire the others.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._journal = AppendTable(
            spark, f"{path}.journal", f"{_SCHEMA}, is_change boolean"
        )

    def read(self) -> DataFrame:
        """Return `user_id, news_id, read_time, read_day, line_no`, with the lowest line number for each read."""
        if not storage.exists(self.spark, self.path):
            return tables.empty(self.spark, _SCHEMA)
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(self.path)
            .select(*_READ_KEY, "line_no")
        )

    def merge(self, reads_df: DataFrame) -> None:
        """Upsert a batch. Only changed partitions are rewritten, so replaying a batch rewrites none."""
        self._publish()
        incoming_df = reads_df.select("*", read_day())
        existing_df = (
            self.read()
            .filter(col("read_day").isin(_collect_partition_days(incoming_df)))
            .selectExpr("*", "line_no AS stored_line")
        )
        min_line_expr = "min(line_no) AS line_no"
        is_change_expr = "min(line_no) IS DISTINCT FROM min(stored_line) AS is_change"
        self._journal.append(
            union_by_name([existing_df, incoming_df])
            .groupBy(*_READ_KEY)
            .agg(expr(min_line_expr), expr(is_change_expr))
        )
        self._publish()

    def superseded(self) -> list[str]:
        """Return the journal directories that are no longer read and can be expired by retention cleanup."""
        journal_path = self._journal.path
        latest_dir = f"batch={self._journal.next_batch() - 1}"
        return [
            f"{journal_path}/{name}"
            for name in storage.list_completed_dirs(self.spark, journal_path, "batch=")
            if name != latest_dir
        ]

    def _publish(self) -> None:
        latest_batch_id = self._journal.next_batch() - 1
        marker_path = f"{self._journal.path}/batch={latest_batch_id}/_published"
        if latest_batch_id >= 0 and not storage.is_write_complete(
            self.spark, marker_path
        ):
            merged_df = self._journal.batch(latest_batch_id)
            changed_df = merged_df.filter(
                col("read_day").isin(
                    _collect_partition_days(merged_df.filter("is_change"))
                )
            ).drop("is_change")
            tables.replace_partitions(
                changed_df, self.path, "read_day", keep_others=True
            )
            storage.mark_finished(self.spark, marker_path)
