"""Helpers for comparing results against DuckDB queries or explicit expected rows."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from clickrank.plans.shared_sql import HOLDOUT_CTES
from clickrank.sources.tables import SCHEMAS, get_table_path

# Scores are rounded to nine decimal places, and the two engines may round the last digit differently.
TOLERANCE = 1.5e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result's rows match the expected rows, ignoring order."""
    actual, expected = rows_of(result), _sort_rows(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _is_close(row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, such as {str(mismatches[:3])[:1500]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query."""
    expected = run_sql(data_dir, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows(result, rows_of(expected))


def read_job_report(output: Path) -> dict:
    """Read the JSON report from a job's output directory."""
    return json.loads((output / "report.json").read_text())


def expected_random_hit_rate(data_dir: str, articles: str, k: int) -> float:
    """Return the expected hit rate of recommending `k` random recent rows of the `articles` relation per test read."""
    sql = f"""
        WITH {HOLDOUT_CTES}
        SELECT avg(chance) FROM (
            SELECT count(*) FILTER (a.news_id = test.news_id) * least({k} / count(*), 1) AS chance
            FROM test JOIN {articles} a ON read_time > pub_time AND read_time < pub_time + 432000
            GROUP BY test.line_no)"""
    return rows_of(run_sql(data_dir, sql))[0][0]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=TOLERANCE)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return actual == expected or (
            len(actual) == len(expected) and all(map(_is_close, actual, expected))
        )
    return actual == expected
