"""Compare every query that has a SQL equivalent with DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from clickrank.plans.directory import named_queries
from clickrank.sources.tables import SCHEMAS
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_table

QUERIES = named_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

# These queries size their workload from the input, or must return rows even when it is empty.
EMPTY_TABLE_QUERIES = (
    "count_vectors",
    "freshness_window_sweep",
    "keyword_true_positives",
    "list_length_sweep",
    "merge_reads_by_day",
    "similar_to_read",
    "similar_unread",
    "stream_user_profiles",
)

CASES = [("odd", name) for name in STATEMENTS] + [
    ("empty", name) for name in EMPTY_TABLE_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, tmp_path_factory):
    """Yield a future per selected case. Comparisons run concurrently because each one leaves most cores idle."""
    data_dirs = {"odd": odd_dir, "empty": str(tmp_path_factory.mktemp("empty"))}
    for table in SCHEMAS:
        write_table(data_dirs["empty"], table, [])

    def compare(dataset: str, query_name: str) -> None:
        assert_matches_sql(
            QUERIES[query_name](spark, data_dirs[dataset]),
            data_dirs[dataset],
            STATEMENTS[query_name],
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
