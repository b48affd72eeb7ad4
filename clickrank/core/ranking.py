"""Helpers for top-k rows per group and ranked array columns. Sort orders use SQL ORDER BY syntax."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def top_k(
    rows: DataFrame, keys: Sequence[str], order: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in the column `rank`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group,
    regardless of group size.
    """
    ranked_df = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS {rank}",
    )
    return ranked_df.filter(f"{rank} <= {k}")


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Return the first row of each group, using arrival order by default."""
    return top_k(rows, keys, order, 1, "_position").drop("_position")


def limit_duplicate_articles(
    articles: DataFrame, content_cols: Sequence[str], k: int
) -> DataFrame:
    """Keep the `k` articles with the lowest ids among those with identical `content_cols`.

    Duplicates have equal scores and ties go to the lower id, so the other duplicates can never reach the top `k`.
    """
    return top_k(
        articles,
        [f"xxhash64({', '.join(content_cols)})", *content_cols],
        "news_id",
        k,
        "_copy",
    ).drop("_copy")


def collect_sorted_list(order: Sequence[str], value_expr: str) -> Column:
    """Collect a SQL expression into an array sorted by the `order` columns. The group size must be bounded."""
    return expr(
        f"sort_array(collect_list(struct({', '.join(order)}, {value_expr} AS _value)))._value"
    )


def explode_picks(df: DataFrame, score_col: str = "score") -> DataFrame:
    """Explode the `picks` array into one row per entry, with `rank`, `news_id` and the score in `score_col`."""
    other_cols = [name for name in df.columns if name != "picks"]
    exploded_df = df.selectExpr(*other_cols, "posexplode(picks) AS (_position, _pick)")
    return exploded_df.selectExpr(
        *other_cols,
        "_position + 1 AS rank",
        "_pick.news_id",
        f"_pick.score AS {score_col}",
    )
