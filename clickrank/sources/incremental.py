"""Incremental Parquet tables that are written in numbered batches and stay consistent if a job is interrupted.

Each batch has its own directory and becomes visible only once committed. Committed batches are
immutable, so readers never see a partial write and batch writes are idempotent. A table supports only
one writer at a time.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickrank.core import storage
from clickrank.core.ranking import first_row_per_group
from clickrank.sources import tables


class AppendTable:
    """An append-only table consisting of the union of its committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self._finished(), default=-1) + 1

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write `rows` as the given batch, unless that batch is already committed."""
        batch_path = f"{self.path}/batch={batch_id}"
        if not storage.is_write_complete(self.spark, batch_path):
            rows.to(self.schema).write.mode("overwrite").parquet(batch_path)
            storage.mark_finished(self.spark, batch_path)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._scan([batch_id]).drop("batch")

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all committed batches, optionally limited to batch IDs below `before`."""
        return self._scan(self._finished(before)).drop("batch")

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append and return the rows whose key is not in the table. `rows` must already be deduplicated."""
        return self.append(self.missing(rows, key))

    def missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table."""
        return rows.join(self.read(), list(key), "left_anti")

    def append(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the next batch and read that batch back."""
        batch_id = self.next_batch()
        self.write(batch_id, rows)
        return self.batch(batch_id)

    def _finished(self, before: float = math.inf) -> list[int]:
        batch_ids = (
            int(name.partition("=")[2])
            for name in storage.list_completed_dirs(self.spark, self.path, "batch=")
        )
        return sorted(batch_id for batch_id in batch_ids if batch_id < before)

    def _scan(self, batch_ids: Iterable[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        batch_paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        if not batch_paths:
            return tables.empty(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )


class ChangeLog(AppendTable):
    """A merge-on-read table whose batches contain only upserted rows. Reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest row per key, optionally limited to batch IDs below `before`."""
        return first_row_per_group(
            self._scan(self._finished(before)), self.key, "batch DESC"
        ).drop("batch")

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the latest row for each of `keys`. Other keys are filtered out before deduplication."""
        versions = self._scan(self._finished()).join(
            keys.select(*self.key), self.key, "left_semi"
        )
        return first_row_per_group(versions, self.key, "batch DESC").select(
            *self.schema.names
        )
