"""Exact deduplication against a persistent index of digests, bucketed and sorted by digest."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, replace, sha2, struct, unhex

from clickrank.core import storage
from clickrank.core.joins import lookup_join
from clickrank.core.scratch import materialize, create_scratch_dir
from clickrank.llm.corpus import WHITESPACE, select_doc_texts, exclude_documents
from clickrank.session import get_parallelism


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text with whitespace removed."""
    return unhex(
        sha2(reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text), 256)
    )


class DigestIndex:
    """Persistent index mapping the digest of every text seen so far to the id of its canonical document.

    The index is a directory of bucketed Parquet files that later sessions can reopen. Joins shuffle only the new
    batch to match the index's buckets; the index itself is not shuffled. Concurrent writers are not supported.

    Args:
        folder: location of the index to open or create. Defaults to a scratch directory removed on application exit.
        buckets: bucket count for a new index, by default one per shuffle task. Choose it for the expected final
            size, at about five million digests per bucket. Ignored for an existing index.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        self._spark = spark
        file_system, location = storage.resolve_hadoop_path(
            spark, folder or create_scratch_dir(spark, "digests")
        )
        self.folder = file_system.makeQualified(location).toString()
        layout_path = f"{self.folder}/_layout.json"
        if not storage.exists(spark, layout_path):
            storage.write_json(
                spark, layout_path, {"buckets": buckets or get_parallelism(spark)}
            )
        self.buckets = storage.read_json(spark, layout_path)["buckets"]

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index in the catalog so Spark can use its bucketing, and yield the table name."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def add(self, docs: DataFrame) -> DataFrame:
        """Flag duplicates within a batch and against the index, and append the new digests.

        Texts are duplicates if they are identical after removing whitespace. An indexed text keeps its existing
        canonical document. Among new duplicates, the longest in code points is kept, with ties broken by smallest
        id. The call is idempotent: retrying a batch leaves the index unchanged and returns the same rows.

        Null, empty and blank texts are duplicates of each other. Texts are hashed without truncation. Rows with a
        null id are dropped and duplicate ids count once (`deduplicate_by_id`). Other columns are ignored, and empty
        input gives empty output.

        Returns:
            One row per document: `doc_id`, `keep_id`, `group_size` (copies in this batch), `kept` and `text_sha256`.
        """
        text = col("text")
        digests = materialize(
            select_doc_texts(docs).select(
                "doc_id",
                text_digest(text).alias("digest"),
                length(text).alias("length"),
            )
        )
        canonical_id = F.min(struct(-col("length"), "doc_id"))["doc_id"]
        groups = materialize(
            digests.groupBy("digest").agg(
                canonical_id.alias("keep_id"), count("*").alias("group_size")
            )
        )
        with self.table() as table_name:
            self._append(groups, table_name)
            indexed_groups = materialize(
                groups.drop("keep_id").join(
                    self._spark.table(table_name).hint("merge"), "digest"
                )
            )
        return lookup_join(digests, indexed_groups, "digest").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id = keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Return a compacted copy in `folder` with one sorted file per bucket. Pass `buckets` to resize the index.

        Every batch adds a file to each bucket, so compact periodically. The source index is not modified. Digests
        already in `folder` are skipped, so the call is safe to retry after a failure.
        """
        target_index = DigestIndex(self._spark, folder, buckets or self.buckets)
        with self.table() as source_table, target_index.table() as target_table:
            target_index._append(self._spark.table(source_table), target_table)
        return target_index

    def _append(self, entries: DataFrame, table_name: str) -> None:
        new_entries = unseen(
            entries.select("digest", "keep_id"), self._spark.table(table_name)
        )
        new_entries.repartition(self.buckets, "digest").write.insertInto(table_name)
        self._spark.catalog.refreshTable(table_name)


def unseen(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return rows whose digest is not indexed, using a sort-merge anti-join. Digests are unique, so there is no skew."""
    return entries.join(index.hint("merge"), "digest", "left_anti")


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the documents kept by `DigestIndex.add`, with all columns. Uses a new index if none is given."""
    dedup_results = (index or DigestIndex(docs.sparkSession)).add(docs)
    return exclude_documents(docs, dedup_results.filter("NOT kept"))
