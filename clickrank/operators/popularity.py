"""Article popularity metrics: total reads, daily reads and daily top-k (hot) lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clickrank.core.joins import add_membership_flag
from clickrank.core.ranking import collect_sorted_list, top_k
from clickrank.defaults import HOT_SLOTS, SPLIT_TIME
from clickrank.functions.times import read_day


def count_total_reads(reads: DataFrame) -> DataFrame:
    """Count reads per article, returning `news_id, reads`."""
    return reads.groupBy("news_id").agg(expr("count(*) AS reads"))


def count_daily_reads(reads: DataFrame) -> DataFrame:
    """Count reads per article and day, returning `news_id, read_day, day_reads`."""
    return reads.groupBy("news_id", read_day()).agg(expr("count(*) AS day_reads"))


def count_reads_by_period(reads: DataFrame, split_time: int = SPLIT_TIME) -> DataFrame:
    """Count each article's train reads, test reads by returning users, reads by new users and distinct readers."""
    is_train = f"read_time < {split_time}"
    return (
        add_membership_flag(reads, reads.filter(is_train), "user_id", "is_old")
        .groupBy("news_id")
        .agg(
            expr(f"count_if({is_train}) AS train_reads"),
            expr(f"count_if(is_old AND NOT {is_train}) AS test_reads"),
            expr("count_if(NOT is_old) AS new_user_reads"),
            expr("count(DISTINCT user_id) AS readers"),
        )
    )


def compute_daily_trend(reads: DataFrame) -> DataFrame:
    """Return daily read counts with the previous day's count and a running total, at most one row per article and day."""
    window_spec = "OVER (PARTITION BY news_id ORDER BY read_day)"
    return count_daily_reads(reads).selectExpr(
        "*",
        f"if(lag(read_day) {window_spec} = read_day - 1, lag(day_reads) {window_spec}, 0) AS previous_day_reads",
        f"sum(day_reads) {window_spec} AS reads_to_date",
    )


def get_daily_top_k(daily_counts: DataFrame, k: int = HOT_SLOTS) -> DataFrame:
    """Return each day's `k` most-read articles from the output of `count_daily_reads`, breaking ties by lower id."""
    return top_k(daily_counts, ["read_day"], "day_reads DESC, news_id", k).select(
        "read_day", "rank", "news_id", "day_reads"
    )


def with_previous_day_hot(
    df: DataFrame, reads: DataFrame, k: int = HOT_SLOTS
) -> DataFrame:
    """Add `hot`: the `k` most-read articles in `reads` on the day before the row's `read_time`, or an empty array."""
    hot_lists = get_daily_top_k(count_daily_reads(reads), k).groupBy(
        expr("read_day + 1 AS _served_on")
    )
    hot_lists = hot_lists.agg(collect_sorted_list(["rank"], "news_id").alias("hot"))
    # Safe to broadcast: there is one list of k ids per calendar day, regardless of log size.
    joined = df.withColumn("_served_on", read_day()).join(
        broadcast(hot_lists), "_served_on", "left"
    )
    return joined.selectExpr(*df.columns, "ifnull(hot, array()) AS hot")
