"""Build slates by blending personalised recommendations with the previous day's most-read (hot) articles."""

from pyspark.sql import DataFrame

from clickrank.defaults import HOT_SLOTS, SLATE_SIZE
from clickrank.operators.popularity import with_previous_day_hot
from clickrank.operators.reads import REQUEST_KEY


def personal_slots(size: int, hot_slots: int) -> str:
    """Return SQL for the number of personalised slots, which is `size` if the previous day has no `hot` articles."""
    return f"if(size(hot) > 0, {size - hot_slots}, {size})"


def blend(
    recommendations: DataFrame,
    reads: DataFrame,
    size: int = SLATE_SIZE,
    hot_slots: int = HOT_SLOTS,
) -> DataFrame:
    """Return `user_id, read_time, news_ids, scores` with each request's top `picks` followed by the hot articles.

    Only `picks` have scores. Neither list is padded if it is short, and an article may appear in both.
    """
    if not 0 <= hot_slots <= size:
        raise ValueError(
            f"A slate of {size} slots cannot hold {hot_slots} hot articles."
        )
    truncated = with_previous_day_hot(recommendations, reads, hot_slots).selectExpr(
        *REQUEST_KEY,
        "hot",
        f"slice(picks, 1, {personal_slots(size, hot_slots)}) AS picks",
    )
    return truncated.selectExpr(
        *REQUEST_KEY, "concat(picks.news_id, hot) AS news_ids", "picks.score AS scores"
    )


def entries(slates: DataFrame) -> DataFrame:
    """Explode slates into one row per slot, with its `origin` and, for personalised articles, its `score`."""
    return slates.selectExpr(
        *REQUEST_KEY, "scores", "posexplode(news_ids) AS (position, news_id)"
    ).selectExpr(
        *REQUEST_KEY,
        "position + 1 AS slot",
        "news_id",
        "if(position < size(scores), 'personal', 'hot') AS origin",
        "get(scores, position) AS score",
    )


def build_hot_slates(
    target_reads: DataFrame, reads: DataFrame, size: int = SLATE_SIZE
) -> DataFrame:
    """Build a slate of only hot articles for each target read, and flag whether it contains the article read."""
    return with_previous_day_hot(target_reads, reads, size).selectExpr(
        "line_no", "user_id", "hot AS slate", "array_contains(hot, news_id) AS hit"
    )
