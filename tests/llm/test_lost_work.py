"""Tests that results are unaffected by repeated loss of shuffle output, as happens whenever an executor is lost."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from clickrank.llm import queries
from tests.comparing import assert_rows, rows_of

JOBS_BETWEEN_FAILURES = 3


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[list[int]]:
    """Unregister all shuffle output every few jobs, at most once per job. Yields the IDs of the affected jobs."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_jobs = []
    output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def inject_failures() -> None:
        while not stop_event.wait(0.02):
            active_jobs = list(status_tracker.getActiveJobsIds())
            if active_jobs and (
                not affected_jobs
                or min(active_jobs) >= affected_jobs[-1] + JOBS_BETWEEN_FAILURES
            ):
                output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                affected_jobs.append(max(active_jobs))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            future.result()


def test_pipeline_output_is_unchanged_by_shuffle_loss(spark, small_dir):
    expected = rows_of(corpus_pipeline.run(spark, small_dir))
    with losing_shuffle_output(spark) as affected_jobs:
        pieces = corpus_pipeline.run(spark, small_dir)
    assert len(affected_jobs) >= 2 * len(corpus_pipeline.STAGES)
    assert_rows(pieces, expected)


@pytest.mark.parametrize("query", [queries.document_shards, queries.embedding_groups])
def test_multi_stage_query_output_is_unchanged_by_shuffle_loss(spark, small_dir, query):
    with losing_shuffle_output(spark) as affected_jobs:
        recovered_rows = rows_of(query(spark, small_dir))
    assert affected_jobs
    assert_rows(query(spark, small_dir), recovered_rows)
