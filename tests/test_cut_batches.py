"""Tests that segmentation holds a bounded number of results as Python objects, regardless of batch size."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from clickrank.defaults import MAX_BROADCAST_BYTES
from clickrank.operators import segmentation


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0])
def test_segmentation_keeps_few_results_in_memory(spark, frame, limit):
    class TrackedResult(list):
        alive = 0

        def __del__(self):
            TrackedResult.alive -= 1

    def segment(text: str, dictionary: tuple) -> TrackedResult:
        TrackedResult.alive += 1
        return TrackedResult([dictionary[0][text[0]], TrackedResult.alive])

    dictionary_df = frame(
        [(str(digit), digit) for digit in range(7)], "word string, value bigint"
    )
    input_df = spark.range(1000, numPartitions=1)
    text_col = expr("repeat(string(id % 7), 1000)")
    results = segmentation._cut(
        input_df, "id", text_col, dictionary_df, segment, pa.list_(pa.int64()), limit
    ).collect()
    assert {key: value for key, (value, _) in results} == {
        key: key % 7 for key in range(1000)
    }
    assert max(live_count for _, (_, live_count) in results) < 150
