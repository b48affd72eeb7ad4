"""Hash-bucketed Parquet tables that support key lookups without a full scan."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickrank.core import storage
from clickrank.sources import tables


@dataclass(frozen=True)
class BucketLayout:
    """A table layout with one partition directory for each of `count` hash buckets of a string or integer `key`.

    A lookup lists only its key's directory. Within it, a Bloom filter skips row groups that lack the key, and the
    sort order enables page skipping.
    """

    key: str
    count: int

    def writer(self, df: DataFrame, *order: str) -> DataFrameWriter:
        """Return a writer for `df` in this layout. Rebalancing splits a hot key's skewed bucket across tasks."""
        bucketed_df = df.selectExpr(
            "*", f"int(crc32(string({self.key})) % {self.count:d}) AS bucket"
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self.key, *order
        )
        parquet_options = {
            f"parquet.bloom.filter.enabled#{self.key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            # Dictionary encoding makes Parquet omit the Bloom filter, and a sorted column compresses well without it.
            f"parquet.enable.dictionary#{self.key}": False,
        }
        return sorted_df.write.partitionBy("bucket").options(**parquet_options)

    def find(
        self,
        spark: SparkSession,
        paths: Iterable[str],
        schema: StructType | str,
        keys: Collection,
    ) -> DataFrame:
        """Look up the rows for a small set of keys in the tables at `paths`."""
        buckets = sorted({crc32(str(key).encode()) % self.count for key in keys})
        bucket_dirs = (
            f"{path}/bucket={bucket}" for path in paths for bucket in buckets
        )
        buckets_df = read_all(
            spark,
            [
                bucket_dir
                for bucket_dir in bucket_dirs
                if storage.exists(spark, bucket_dir)
            ],
            schema,
        )
        return buckets_df.filter(col(self.key).isin(*keys))


def read_all(
    spark: SparkSession, paths: Collection[str], schema: StructType | str
) -> DataFrame:
    """Read all buckets of the tables at `paths`."""
    if not paths:
        return tables.empty(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
