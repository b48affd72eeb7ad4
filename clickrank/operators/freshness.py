"""Count the candidate articles in each request's freshness window without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, explode, expr, lit

from clickrank.core.joins import lookup_join, union_by_name
from clickrank.core.ordered import add_running_aggregates
from clickrank.core.scratch import materialize
from clickrank.defaults import DAY, FRESH_WINDOW
from clickrank.functions.times import age, is_fresh
from clickrank.operators.evaluation import sweep_parameter, total
from clickrank.operators.reads import REQUEST_KEY, get_distinct_requests


def _count_before(
    boundaries: DataFrame, event_counts: DataFrame, **latest: str
) -> DataFrame:
    """Add `earlier` to each `instant, shift` boundary: the running total of `events` strictly before its `instant`."""
    # Boundary rows have null `events` and nulls sort first, so events at the same timestamp are excluded.
    running_totals = add_running_aggregates(
        union_by_name([boundaries, event_counts]),
        [],
        ["instant", "events", "shift"],
        {"earlier": "events"},
        latest,
    )
    return running_totals.filter("events IS NULL")


def count_candidates(
    reads: DataFrame, articles: DataFrame, window: int = FRESH_WINDOW
) -> DataFrame:
    """Return each request's `candidates` count, `newest_id`, and whether any article read was fresh (`reachable`)."""
    joined = lookup_join(
        reads, articles.select("news_id", "pub_time"), "news_id", "left"
    )
    requests = materialize(
        joined.groupBy(*REQUEST_KEY).agg(
            (count_if(is_fresh(window)) > 0).alias("reachable")
        )
    )

    boundaries = (
        requests.select("read_time")
        .distinct()
        .selectExpr("*", f"explode(array(0, {1 - window})) AS shift")
    )
    publications = articles.groupBy(expr("pub_time AS instant"))
    publications = publications.agg(
        expr("count(*) AS events"), expr("min(news_id) AS first_id")
    )
    running_totals = _count_before(
        boundaries.selectExpr("*", "read_time + shift AS instant"),
        publications,
        newest_id="first_id",
    )
    candidate_counts = running_totals.groupBy("read_time").agg(
        expr("max(earlier) - min(earlier) AS candidates"),
        expr("max(newest_id) FILTER (WHERE shift = 0) AS newest_id"),
    )
    return lookup_join(requests, candidate_counts, "read_time").selectExpr(
        *REQUEST_KEY,
        "candidates",
        "if(candidates > 0, newest_id, NULL) AS newest_id",
        "reachable",
    )


def evaluate_freshness_windows(
    reads: DataFrame, articles: DataFrame, max_days: int = 10
) -> DataFrame:
    """Count the candidate pairs to score and the reads covered for each window of 1 to `max_days` days."""
    windows = {days: days * DAY for days in range(1, max_days + 1)}
    request_counts = materialize(
        get_distinct_requests(reads)
        .groupBy(expr("read_time AS instant"))
        .agg(expr("count(*) AS events"))
    )
    boundaries = (
        articles.groupBy("pub_time")
        .count()
        .withColumn("shift", explode(lit([1, *windows.values()])))
    )
    running_totals = _count_before(
        boundaries.selectExpr("count", "shift", "pub_time + shift AS instant"),
        request_counts,
    )
    # For each shift, count the (article, request) pairs where read_time < pub_time + shift.
    pair_counts = running_totals.groupBy("shift").agg(
        expr("sum(count * CAST(earlier AS decimal(19, 0))) AS pairs")
    )
    reads_with_age = lookup_join(
        reads, articles.select("news_id", "pub_time"), "news_id", "left"
    ).withColumn("age", age())

    def build_metrics(window: int) -> dict[str, str]:
        reachable_count = f"count_if(age > 0 AND age < {window})"
        return {
            "candidate_pairs": f"bigint({total('pairs', f'shift = {window}')} - {total('pairs', 'shift = 1')})",
            "reachable_reads": reachable_count,
            "reachable_share": f"try_divide({reachable_count}, count(line_no))",
        }

    return sweep_parameter(
        union_by_name([reads_with_age, pair_counts]),
        "window_days",
        {days: build_metrics(window) for days, window in windows.items()},
    )
