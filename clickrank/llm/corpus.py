"""Shared definitions of document identity and word separators for the operators that compare documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from clickrank.core.scratch import materialize, materialize_with_metrics

# Word separators: ASCII whitespace (space, and tab through carriage return).
WHITESPACE = " \t\n\x0b\x0c\r"


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate rows by `key`, keeping all columns.

    Rows with a null key cannot be referenced and are dropped. Among duplicates, the row with the greatest
    `content_col` is kept, with nulls ranked lowest. If the keys are already unique, only the key column is scanned.
    """
    keyed_rows = df.filter(col(key).isNotNull())
    duplicate_keys, metrics = materialize_with_metrics(
        keyed_rows.groupBy(key).count().filter("count > 1").select(key), keys="count(*)"
    )
    if not metrics["keys"]:
        return keyed_rows
    duplicates = filter_by_ids(keyed_rows, duplicate_keys, key).select(
        key, struct(content_col).alias("rank"), struct("*").alias("row")
    )
    deduplicated = (
        duplicates.groupBy(key).agg(max_by("row", "rank").alias("row")).select("row.*")
    )
    return filter_by_ids(keyed_rows, duplicate_keys, key, "left_anti").union(
        materialize(deduplicated)
    )


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` with nulls as empty strings, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "ifnull(text, '') AS text")
    )


def filter_by_ids(
    df: DataFrame, ids: DataFrame, key: str = "doc_id", how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose key is in `ids`, or drop them if `how` is `left_anti`. Column order is preserved."""
    return select_columns_like(df.join(ids.select(key), key, how), df)


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those in `excluded_ids`, keeping all columns."""
    return filter_by_ids(deduplicate_by_id(docs), excluded_ids, how="left_anti")


def select_columns_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns of `reference_df` from `df` in the same order, quoting names to allow special characters."""
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in reference_df.columns)
    )
