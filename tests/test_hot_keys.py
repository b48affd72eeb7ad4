"""Tests that core operators remain correct and parallel under heavy key skew."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from clickrank.core.joins import add_membership_flag, lookup_join
from clickrank.core.ordered import asof_join, add_row_number, add_running_aggregates
from clickrank.core.ranking import top_k
from clickrank.core.tiles import TileSize, Tiling
from clickrank.plans import content, site, text
from tests.comparing import assert_rows


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def many_slices(configure):
    configure("spark.sql.shuffle.partitions", 11)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_running_aggregates_span_partitions_of_skewed_key(frame, many_slices):
    rng = random.Random(1)
    keys = [rng.choice([5] * 6 + [None] * 2 + [rng.randrange(10)]) for _ in range(600)]
    rows = [
        (key, position, rng.randrange(-5, 9) if rng.random() < 0.03 else None)
        for position, key in enumerate(keys)
    ]
    prior_values, expected = defaultdict(list), []
    for key, position, value in rows:
        expected.append(
            (
                key,
                position,
                value,
                sum(prior_values[key]),
                prior_values[key][-1] if prior_values[key] else None,
            )
        )
        prior_values[key] += [] if value is None else [value]

    unordered_df = frame(
        rng.sample(rows, len(rows)), "key bigint, position bigint, value bigint"
    )
    result_df = add_running_aggregates(
        unordered_df,
        ["key"],
        ["position"],
        totals={"total": "value"},
        latest={"previous": "value"},
    )
    assert_rows(result_df, expected)
    assert len(result_df.inputFiles()) > 4


def test_row_numbers_are_contiguous_across_partitions(frame, many_slices):
    squares_df = frame([(number**2,) for number in range(200, 0, -1)], "value bigint")
    assert_rows(
        add_row_number(squares_df, [], ["value"], "number"),
        [(number**2, number) for number in range(1, 201)],
    )


def test_asof_join_matches_only_strictly_earlier_events(frame, many_slices):
    events_df = frame(
        [(1, 10, "a"), (1, 90, "b"), (2, 5, "c")],
        "key bigint, moment bigint, value string",
    )
    probes_df = frame(
        [(1, ts) for ts in range(100)] + [(3, 50)], "key bigint, moment bigint"
    )
    expected = [
        (1, ts, None if ts <= 10 else "a" if ts <= 90 else "b") for ts in range(100)
    ]
    assert_rows(
        asof_join(probes_df, events_df, ["key"], "moment", found="value"),
        [*expected, (3, 50, None)],
    )


def test_lookup_join_with_own_aggregate_uses_skew_join(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    log_df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id % 50 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        lookup_join(log_df, log_df.groupBy("key").count(), "key")
        .groupBy("key")
        .max("count", "value")
    )
    assert "skew=true" in get_executed_plan(joined_df, capsys)


def test_membership_flag_ignores_duplicate_and_null_members(frame):
    facts_df = frame([(1,), (2,), (None,)], "key bigint")
    members_df = frame([(1,), (1,), (None,)], "key bigint")
    assert_rows(
        add_membership_flag(facts_df, members_df, "key", "known"),
        [(1, True), (2, False), (None, False)],
    )
    with pytest.raises(TypeError):
        lookup_join(facts_df, frame([(1,)], "key int"), "key")


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_k(
        spark.range(1000, numPartitions=4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        "id DESC",
        2,
    )
    assert "Partial" in get_executed_plan(top_df, capsys).partition("Exchange")[2]
    assert_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])


def test_skewed_cell_is_split_into_bounded_tiles_covering_each_pair_once(spark):
    queries_df = spark.range(400).selectExpr(
        "if(id < 390, 0, id) AS cell", "id AS user_id"
    )
    articles_df = spark.range(396).selectExpr(
        "if(id < 380, 0, id) AS cell", "id AS news_id"
    )

    def count_tile_rows(query_block: pa.Table, article_block: pa.Table) -> pa.Table:
        return pa.table(
            {"queries": [query_block.num_rows], "articles": [article_block.num_rows]}
        )

    tiling = Tiling(
        queries_df, articles_df, ["user_id"], TileSize(queries=22, articles=22)
    )
    tiles = (
        tiling.apply(
            count_tile_rows, StructType.fromDDL("queries bigint, articles bigint")
        )
        .coalesce(4)
        .collect()
    )
    assert sum(tile.queries * tile.articles for tile in tiles) == 390 * 380 + 6
    assert max(map(max, tiles)) < 2 * 22


@pytest.mark.parametrize(
    "query",
    [
        content.content_top_five,
        content.approx_content_top_five,
        site.similar_articles_hit_rate,
        site.approx_similar_articles,
    ],
)
def test_searches_use_only_equi_joins(spark, small_dir, capsys, monkeypatch, query):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    intermediate_plans, _, final_plan = plans.rpartition("== Physical Plan ==")
    assert (
        intermediate_plans
        and "CartesianProduct" not in plans
        and "NestedLoop" not in plans
    )
    # Intermediate steps may use a single partition to merge the partial results of a global aggregate.
    assert (
        "SinglePartition"
        not in re.sub(
            r"SinglePartition.*\n.*Aggregate\(keys=\[\]", "", intermediate_plans
        )
        + final_plan
    )


def test_tfidf_shuffles_only_whole_documents(spark, small_dir, capsys):
    text.smooth_tfidf_vectors(spark, small_dir).explain()
    assert "hashpartitioning" not in capsys.readouterr().out.partition("Generate")[0]
