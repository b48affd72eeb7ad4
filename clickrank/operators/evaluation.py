"""Compute hit rates of recommendation lists against observed reads.

A read is *evaluated* if it has a recommendation list, and is a *hit* if its article is on that list.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from clickrank.core.joins import lookup_join, union_by_name
from clickrank.core.ordered import add_running_aggregates
from clickrank.core.scratch import materialize
from clickrank.defaults import HOT_SLOTS, SLATE_SIZE
from clickrank.functions.times import read_day
from clickrank.operators.popularity import (
    count_daily_reads,
    get_daily_top_k,
    with_previous_day_hot,
)
from clickrank.operators.reads import REQUEST_KEY
from clickrank.operators.slates import personal_slots


def _with_hit_rate(counts: DataFrame, base: str = "evaluated") -> DataFrame:
    return counts.selectExpr("*", f"try_divide(hits, {base}) AS hit_rate")


def _join_recommendation_lists(
    reads: DataFrame,
    recs: DataFrame,
    on: Sequence[str] = REQUEST_KEY,
    how: str = "inner",
) -> DataFrame:
    """Use a sort-merge join, not a broadcast: both sides have similar row counts, regardless of optimizer estimates."""
    return lookup_join(reads, recs.hint("merge"), on, how)


def total(expr: str, where: str = "true") -> str:
    """Return a SQL sum expression that defaults to 0 when no rows match."""
    return f"ifnull(sum({expr}) FILTER (WHERE {where}), 0)"


def sweep_parameter(
    df: DataFrame, param_name: str, metrics: Mapping[int | str, Mapping[str, str]]
) -> DataFrame:
    """Return one row of SQL aggregates per parameter value in a single pass, even for empty input."""
    results = (
        f"struct({value!r} AS {param_name}, {', '.join(f'{sql} AS {name}' for name, sql in aggregates.items())})"
        for value, aggregates in metrics.items()
    )
    return df.selectExpr(f"array({', '.join(results)}) AS results").selectExpr(
        "inline(results)"
    )


def as_id_lists(recs: DataFrame) -> DataFrame:
    """Replace the scored `picks` column, if present, with its `news_ids`."""
    return (
        recs.selectExpr("* EXCEPT (picks)", "picks.news_id AS news_ids")
        if "picks" in recs.columns
        else recs
    )


def hit_rate(
    reads: DataFrame,
    recs: DataFrame,
    by: Sequence[Column] = (),
    on: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Compute `test_reads, evaluated, hits, hit_rate` for lists of `news_ids`, overall or grouped by `by`."""
    joined = _join_recommendation_lists(reads, recs.select(*on, "news_ids"), on, "left")
    return _with_hit_rate(
        joined.groupBy(*by).agg(
            F.expr("count(*) AS test_reads"),
            F.expr("count_if(size(news_ids) > 0) AS evaluated"),
            F.expr("count_if(array_contains(news_ids, news_id)) AS hits"),
        )
    )


def hit_rates(
    reads: DataFrame, recs: DataFrame, rec_columns: Sequence[str], param_name: str
) -> DataFrame:
    """Compute `evaluated, hits, hit_rate` for each of `rec_columns`, with its name in the `param_name` column."""
    id_lists = recs.selectExpr(
        *REQUEST_KEY, *(f"{name}.news_id AS {name}" for name in rec_columns)
    )
    metrics = {
        name: {
            "evaluated": f"count_if(size({name}) > 0)",
            "hits": f"count_if(array_contains({name}, news_id))",
        }
        for name in rec_columns
    }
    return _with_hit_rate(
        sweep_parameter(
            _join_recommendation_lists(reads, id_lists), param_name, metrics
        )
    )


def daily_hit_rate_of_rows(reads: DataFrame, recs: DataFrame) -> DataFrame:
    """Compute the daily `hit_rate` for lists of any length, given as rows of `user_id, read_time, news_id`."""
    item_key = [*REQUEST_KEY, "news_id"]
    flagged = reads.selectExpr(*item_key, "true AS is_read").union(
        recs.selectExpr(*item_key, "false").dropna()
    )
    per_item = flagged.groupBy(*item_key).agg(
        F.expr("count_if(is_read) AS reads"), F.expr("bool_or(NOT is_read) AS listed")
    )
    per_request = per_item.groupBy(*REQUEST_KEY).agg(
        F.expr("sum(reads) AS reads"),
        F.expr("bool_or(listed) AS has_list"),
        F.expr(f"{total('reads', where='listed')} AS hits"),
    )
    by_day = per_request.filter("reads > 0").groupBy(read_day())
    return _with_hit_rate(
        by_day.agg(
            F.expr("sum(reads) AS test_reads"),
            F.expr(f"{total('reads', where='has_list')} AS evaluated"),
            F.expr("sum(hits) AS hits"),
        )
    )


def evaluate_hot_baseline(reads: DataFrame, k: int = HOT_SLOTS) -> DataFrame:
    """Compute the daily hit rate of the previous day's top `k` articles. Reads without a list count as misses."""
    daily_counts = count_daily_reads(reads)
    hot_articles = get_daily_top_k(daily_counts, k).selectExpr(
        "read_day + 1 AS read_day", "news_id", "true AS is_hot"
    )
    by_day = daily_counts.join(hot_articles, ["read_day", "news_id"], "left").groupBy(
        "read_day"
    )
    counts = by_day.agg(
        F.expr("sum(day_reads) AS test_reads"),
        F.expr(f"{total('day_reads', where='is_hot')} AS hits"),
    )
    return _with_hit_rate(counts, base="test_reads")


def evaluate_slate_mixes(
    reads: DataFrame, personal_recs: DataFrame, slate_size: int = SLATE_SIZE
) -> DataFrame:
    """Compute the hit rate for each number of hot slots from 0 to `slate_size`."""
    joined = with_previous_day_hot(
        _join_recommendation_lists(reads, as_id_lists(personal_recs)), reads, slate_size
    )

    def build_metrics(hot_slots: int) -> dict[str, str]:
        in_personal = f"array_position(news_ids, news_id) BETWEEN 1 AND {personal_slots(slate_size, hot_slots)}"
        in_hot = f"array_position(hot, news_id) BETWEEN 1 AND {hot_slots}"
        return {"evaluated": "count(*)", "hits": f"count_if({in_personal} OR {in_hot})"}

    return _with_hit_rate(
        sweep_parameter(
            joined,
            "hot_slots",
            {
                hot_slots: build_metrics(hot_slots)
                for hot_slots in range(slate_size + 1)
            },
        )
    )


def evaluate_list_lengths(
    reads: DataFrame, personal_recs: DataFrame, max_length: int
) -> DataFrame:
    """Compute the hit rate and number of distinct articles shown for each list length up to `max_length`."""
    id_lists = materialize(as_id_lists(personal_recs))
    hit_ranks = (
        _join_recommendation_lists(reads, id_lists)
        .groupBy(F.expr("array_position(news_ids, news_id) AS hit_at"))
        .count()
    )
    exploded = id_lists.selectExpr("posexplode(news_ids) AS (position, news_id)")
    best_ranks = exploded.groupBy("news_id").agg(
        F.expr("min(position) + 1 AS shown_at")
    )
    metrics = {
        length: {
            "evaluated": total("count"),
            "hits": total("count", where=f"hit_at BETWEEN 1 AND {length}"),
            "articles_shown": f"count_if(shown_at <= {length})",
        }
        for length in range(1, max_length + 1)
    }
    results = sweep_parameter(
        union_by_name([hit_ranks, best_ranks]), "list_length", metrics
    )
    return _with_hit_rate(results).select(
        "list_length", "evaluated", "hits", "hit_rate", "articles_shown"
    )


def compare_recommenders(
    reads: DataFrame, recs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per recommender, with its hit rate over all `reads` and its coverage.

    Lists of `news_ids` are keyed by the requests or users in `reads`. Unlike in `hit_rate`, a read without
    a list counts as a miss, so a recommender cannot inflate its score by serving only easy requests.
    """

    def compute_metrics(name: str, recs: DataFrame) -> DataFrame:
        hits = hit_rate(
            reads, recs, on=[key for key in REQUEST_KEY if key in recs.columns]
        )
        article_count = (
            recs.selectExpr("explode(news_ids)")
            .distinct()
            .selectExpr("count(*) AS articles_shown")
        )
        return union_by_name([hits, article_count]).withColumn("recommender", lit(name))

    count_columns = ("test_reads", "evaluated", "hits", "articles_shown")
    summary = union_by_name(
        map(compute_metrics, recs_by_name, recs_by_name.values())
    ).groupBy("recommender")
    summary = _with_hit_rate(
        summary.agg(*(F.expr(f"{total(name)} AS {name}") for name in count_columns)),
        base="test_reads",
    )
    return summary.selectExpr("*", "try_divide(evaluated, test_reads) AS read_coverage")


def next_click_hits(
    site_reads: DataFrame, site_news: DataFrame, neighbour_lists: DataFrame
) -> DataFrame:
    """Compute, per source topic, how often a user's next article is a nearest neighbour of the previous one.

    Neighbours have the same topic as their source article, so `within_topic` is an upper bound on `hits`.
    """
    clicks = lookup_join(
        site_reads.dropna().distinct(),
        site_news.selectExpr("news_id", "topic AS next_topic"),
        "news_id",
    )
    lag_columns = {"owner": "news_id", "topic": "next_topic"}
    transitions = add_running_aggregates(
        clicks, ["user_id"], ["read_time", "event_id"], latest=lag_columns
    ).filter("owner != news_id")
    by_topic = lookup_join(
        transitions, as_id_lists(neighbour_lists).hint("merge"), "owner", "left"
    ).groupBy("topic")
    counts = by_topic.agg(
        F.expr("count(*) AS moves"),
        F.expr("count_if(next_topic = topic) AS within_topic"),
        F.expr("count_if(array_contains(news_ids, news_id)) AS hits"),
    )
    return _with_hit_rate(counts, base="moves")
