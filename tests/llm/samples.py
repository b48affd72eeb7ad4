"""Test helpers and synthetic documents covering nulls, blanks, duplicates, long texts and column name conflicts."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from clickrank.sources.tables import from_rows, get_table_path
from tests.comparing import assert_rows, rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two WORDS",
    "  leading and trailing \n",
    "no break or　wide\x85space\x1cis a gap",
    "ÉCOLE école Straße ΣΟΦΟΣ é İ",
    "汉字没有空格 𠀀 🙂🙂 \x00 \x01 �",
    "a▁literal ▁marker <s> </s> <0x41> <|endoftext|>",
    "1234 ... 5,6 %%%",
]

# Column names that the operators use themselves, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "count rank row digest length keep_id kept size shard slot node other key cell fingerprint component_id hits cut "
    "bucket n_words n_removed score lang_pred found draw ids counts keys n_tokens stem task unit scope links part "
    "turns pieces copies _route _slice a.b `c"
).split()


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    return from_rows(
        spark,
        (dict(zip(struct_type.names, row, strict=True)) for row in rows),
        struct_type,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_random_text(
    rng: random.Random, num_words: int, vocabulary: int = 100_000
) -> str:
    """Generate `num_words` space-separated random words from a vocabulary of the given size."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def assert_equals_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same schema and rows as a DuckDB query over the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(result, rows_of(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
