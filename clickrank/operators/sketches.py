"""Approximate read log statistics computed from mergeable sketches of bounded size."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from clickrank.core.joins import lookup_join
from clickrank.functions.times import age, read_day

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
READER_SKETCH_BITS = 13

AGE_PERCENTILES = (25, 50, 75, 90, 99)


def reader_sketches(reads: DataFrame) -> DataFrame:
    """Return `news_id, read_day, day_reads, sketch`, with a HyperLogLog sketch of each article's daily readers."""
    return reads.groupBy("news_id", read_day()).agg(
        count("*").alias("day_reads"),
        hll_sketch_agg("user_id", READER_SKETCH_BITS).alias("sketch"),
    )


def estimate_daily_readers(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct readers of each article."""
    cumulative_window = Window.partitionBy("news_id").orderBy("read_day")
    return sketches.select(
        "news_id",
        "read_day",
        "day_reads",
        hll_sketch_estimate("sketch").alias("day_readers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "readers_to_date"
        ),
    )


def estimate_readers_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each article's read count and estimated distinct readers over an inclusive date range."""
    sketches_in_range = sketches.filter(col("read_day").between(first_day, last_day))
    return sketches_in_range.groupBy("news_id").agg(
        F.sum("day_reads").alias("reads"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("readers"),
    )


def find_heavy_hitters(reads: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every article with at least `share` of a day's reads, and none with less than `share / 2`.

    The error of a frequent-items sketch is at most 3.5 * total reads / capacity, which the capacity used here
    keeps below `share / 4` of the reads. A cutoff of `0.75 * share` therefore satisfies both guarantees.
    """
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(15 / share)
    daily_top_k = reads.groupBy(read_day()).agg(
        count("*").alias("day_total"),
        call_function(
            "approx_top_k", col("news_id"), lit(k), lit(max_items_tracked)
        ).alias("top"),
    )
    articles = daily_top_k.select(
        "read_day", "day_total", inline("top").alias("news_id", "estimated_reads")
    )
    heavy_hitters = articles.filter(
        col("estimated_reads") >= 0.75 * share * col("day_total")
    )
    return heavy_hitters.select("read_day", "news_id", "day_total", "estimated_reads")


def estimate_age_quantiles(
    reads: DataFrame, articles: DataFrame, percentiles: Sequence[int] = AGE_PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of article age at read time, with a rank error of at most 0.1%."""
    reads_with_pub_time = lookup_join(
        reads, articles.select("news_id", "pub_time").dropna(), "news_id"
    )
    daily_stats = reads_with_pub_time.groupBy(read_day()).agg(
        count("*").alias("day_reads"),
        percentile_approx(
            age(), [pct / 100 for pct in percentiles], accuracy=2000
        ).alias("ages"),
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)), "ages")).alias(
        "pct", "age_seconds"
    )
    return daily_stats.select("read_day", "day_reads", quantiles).select(
        "read_day", "pct", "day_reads", "age_seconds"
    )
