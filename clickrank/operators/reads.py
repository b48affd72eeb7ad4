"""Read log operations: train/test splitting, user cohorts and read histories.

A log has the columns `line_no, user_id, news_id, read_time`. Repeated reads are not deduplicated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    flatten,
    max_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from clickrank.core.joins import lookup_join
from clickrank.core.ordered import asof_join, add_row_number
from clickrank.core.ranking import collect_sorted_list
from clickrank.defaults import SPLIT_TIME
from clickrank.functions.times import read_day

# A recommendation request is identified by a user and the timestamp, in seconds, of one of their reads.
REQUEST_KEY = ["user_id", "read_time"]


@dataclass(frozen=True)
class Holdout:
    """A time-based split. Later reads go to `test` if the user appears in `train`, otherwise to `new_users`."""

    train: DataFrame
    test: DataFrame
    new_users: DataFrame


def split_by_time(reads: DataFrame, split_time: int = SPLIT_TIME) -> Holdout:
    """Split a log at `split_time`. Reads at exactly `split_time` belong to the test period."""
    train = reads.filter(f"read_time < {split_time}")
    holdout = reads.filter(f"read_time >= {split_time}")
    train_users = train.select("user_id").distinct()
    return Holdout(
        train,
        lookup_join(holdout, train_users, "user_id", "left_semi"),
        lookup_join(holdout, train_users, "user_id", "left_anti"),
    )


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows whose `user_id` appears in `users`, which may contain duplicates."""
    return lookup_join(
        df, users.select("user_id").distinct(), "user_id", "left_semi"
    ).select(*df.columns)


def get_distinct_requests(reads: DataFrame) -> DataFrame:
    """Return the distinct requests in a log."""
    return reads.select(*REQUEST_KEY).distinct()


def assign_cohorts(reads: DataFrame, split_time: int = SPLIT_TIME) -> DataFrame:
    """Count each user's reads before and after the split, and assign a cohort: old, new or train_only."""
    user_stats = reads.groupBy("user_id").agg(
        count_if(col("read_time") < split_time).alias("reads_before"),
        count_if(col("read_time") >= split_time).alias("reads_after"),
        F.min("read_time").alias("first_read"),
        F.max("read_time").alias("last_read"),
    )
    cohort = (
        when(col("reads_before") == 0, "new")
        .when(col("reads_after") == 0, "train_only")
        .otherwise("old")
    )
    return user_stats.select(
        "user_id",
        cohort.alias("cohort"),
        "reads_before",
        "reads_after",
        "first_read",
        "last_read",
    )


def get_previous_reads(requests: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the user's latest read strictly before each distinct request, if any."""
    latest_per_second = reads.groupBy(*REQUEST_KEY).agg(
        max_by("news_id", "line_no").alias("news_id")
    )
    request_keys = get_distinct_requests(requests).dropna()
    return asof_join(
        request_keys,
        latest_per_second,
        ["user_id"],
        "read_time",
        prev_news_id="news_id",
        prev_time="read_time",
    )


def build_histories(reads: DataFrame) -> DataFrame:
    """Return one row per user with all their reads in chronological order.

    Reads are collected and sorted per day, so the final aggregation only concatenates arrays, even for very
    active users. Each row must still fit in memory; `history_pages` has no such limit.
    """
    daily_reads = reads.groupBy("user_id", read_day()).agg(
        sort_array(collect_list(struct("read_time", "line_no", "news_id"))).alias(
            "reads"
        )
    )
    return daily_reads.groupBy("user_id").agg(
        F.sum(size("reads")).alias("read_count"),
        flatten(collect_sorted_list(["read_day"], "reads.news_id")).alias("news_ids"),
        flatten(collect_sorted_list(["read_day"], "reads.read_time")).alias(
            "read_times"
        ),
    )


def history_pages(reads: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each user's full history into numbered pages of `page_size` reads to bound the row size."""
    numbered = add_row_number(reads, ["user_id"], ["read_time", "line_no"], "entry_no")
    return numbered.groupBy(
        "user_id", ceil(col("entry_no") / page_size).alias("page_no")
    ).agg(
        collect_sorted_list(["entry_no"], "news_id").alias("news_ids"),
        collect_sorted_list(["entry_no"], "read_time").alias("read_times"),
    )


def click_times(reads: DataFrame) -> DataFrame:
    """Return each user's read times in ascending order, serialised as a JSON array."""
    return build_histories(reads).select(
        "user_id",
        col("read_count").alias("click_count"),
        to_json("read_times").alias("payload"),
    )
