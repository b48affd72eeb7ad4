"""Content-based recommender that ranks fresh articles by cosine similarity to the user profile, minus an age penalty.

An article's score is `cosine - age / window`, which has the upper bound `1 - age / window`. The search
therefore scans from newest to oldest and stops once the top k can no longer change. The more articles
are published per hour, the earlier it stops. The result is exact.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from clickrank.core.arrays import index_chunks, to_matrix
from clickrank.core.joins import lookup_join, union_by_name
from clickrank.core.leaders import TopKAccumulator
from clickrank.core.ranking import limit_duplicate_articles
from clickrank.core.scratch import materialize
from clickrank.core.tiles import Kernel, TileSize, Tiling, merge_top_k
from clickrank.defaults import FRESH_WINDOW, SLATE_SIZE
from clickrank.functions.vectors import has_nonzero_norm
from clickrank.operators.profiles import Catalogue, build_mean_profiles
from clickrank.operators.reads import REQUEST_KEY, get_distinct_requests
from clickrank.session import run_concurrently

TILE_SIZE = TileSize(queries=65_536, articles=65_536)

_ARTICLES_PER_STEP, _REQUESTS_AT_ONCE = 256, 1024


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def score_tile(queries: pa.Table, articles: pa.Table, k: int, window: int) -> pa.Table:
    """Add a `picks` column with the top `k` articles for each request in a tile."""
    queries = queries.sort_by("read_time")
    read_times = queries["read_time"].to_numpy()
    profiles = normalize_rows(to_matrix(queries["profile"]))
    time_order = np.argsort(articles["pub_time"].to_numpy())
    pub_times = articles["pub_time"].to_numpy()[time_order]
    vectors = normalize_rows(to_matrix(articles["vec"]))[time_order]

    # Encode the age penalty as two extra dimensions so one float32 matrix product estimates the full scores.
    query_matrix = np.column_stack(
        [profiles, np.ones(len(read_times)), (read_times[0] - read_times) / window]
    ).astype(np.float32)
    article_matrix = np.column_stack(
        [vectors, (pub_times - read_times[0]) / window, np.ones(len(vectors))]
    ).astype(np.float32)
    tolerance = 32 * query_matrix.shape[1] * float(np.finfo(np.float32).eps)

    top_k = TopKAccumulator(np.full(len(read_times), k), above=0)
    thresholds = np.zeros(len(read_times))
    # Scan backwards once for all requests, so the few that need a long lookback are batched together.
    active = np.empty(0, np.intp)
    num_pending = len(read_times)
    for stop in range(
        np.searchsorted(pub_times, read_times[-1]), 0, -_ARTICLES_PER_STEP
    ):
        start = max(stop - _ARTICLES_PER_STEP, 0)
        first_eligible = np.searchsorted(read_times, pub_times[start], "right")
        active = np.append(np.arange(first_eligible, num_pending), active)
        num_pending = first_eligible
        active = active[
            1 - (read_times[active] - pub_times[stop - 1]) / window > thresholds[active]
        ]
        for rows in map(active.take, index_chunks(len(active), _REQUESTS_AT_ONCE)):
            estimates = query_matrix[rows] @ article_matrix[start:stop].T
            early_read_times = read_times[
                rows[: np.searchsorted(read_times[rows], pub_times[stop - 1], "right")]
            ]
            estimates[: len(early_read_times)][
                pub_times[start:stop] >= early_read_times[:, None]
            ] = -np.inf
            has_candidates = estimates.max(axis=1) > thresholds[rows] - tolerance
            if not has_candidates.any():
                continue
            rows = rows[has_candidates]
            query_idx, article_idx = top_k.contenders(
                rows, estimates[has_candidates], tolerance
            )
            query_idx = rows[query_idx]
            article_idx = start + article_idx
            cosines = np.einsum(
                "ij,ij->i",
                profiles.take(query_idx, axis=0),
                vectors.take(article_idx, axis=0),
            )
            top_k.offer_pairs(
                query_idx,
                time_order[article_idx],
                cosines - (read_times[query_idx] - pub_times[article_idx]) / window,
            )
            thresholds[rows] = top_k.bar(rows)
    return queries.append_column("picks", top_k.picks(articles["news_id"]))


@dataclass(frozen=True)
class ContentSearch:
    """Materialized candidate articles, reusable across top-`k` searches.

    `busiest` is the approximate peak number of candidates within one freshness window.
    """

    articles: DataFrame
    busiest: int
    k: int
    window: int

    @classmethod
    def over(
        cls, catalogue: Catalogue, k: int = SLATE_SIZE, window: int = FRESH_WINDOW
    ) -> "ContentSearch":
        """Select dated articles with non-zero vectors. Among duplicates, only the `k` lowest IDs can win a tie."""
        scorable = catalogue.articles.filter("pub_time IS NOT NULL").filter(
            has_nonzero_norm("vec")
        )
        articles = materialize(
            limit_duplicate_articles(scorable, ["pub_time", "vec"], k)
        )
        counts = articles.groupBy(expr(f"floor(pub_time / {window})")).count()
        return cls(articles, counts.agg(F.max("count")).first()[0] or 0, k, window)

    def best(
        self,
        queries: DataFrame,
        tile_size: TileSize = TILE_SIZE,
        score_fn: Kernel = score_tile,
        ids_only: bool = False,
    ) -> DataFrame:
        """Return `user_id, read_time, picks` for the `scorable_requests` with at least one positive score.

        Articles are grouped into time bins of about half a tile. The first pass searches each request's own bin
        and the previous one. If two bins do not span the window, a second pass searches older bins that could
        still beat the k-th score. Only the requests that need it, and their results, are shuffled again.

        With `ids_only`, return `news_ids` instead of `picks`. Final results then omit the scores, which dominate their size.
        """
        output_expr, output_col = (
            ("picks.news_id AS news_ids", "news_ids")
            if ids_only
            else ("picks", "picks")
        )
        bin_width = math.ceil(
            self.window / max(math.ceil(2 * self.busiest / tile_size.articles), 1)
        )
        query_bin = f"floor(read_time / {bin_width})"
        article_bin = f"floor(pub_time / {bin_width})"
        kernel = partial(score_fn, k=self.k, window=self.window)

        binned_articles = self.articles.selectExpr(
            "*", f"explode(array({article_bin}, {article_bin} + 1)) AS cell"
        )
        binned_queries = queries.selectExpr("*", f"{query_bin} AS cell")
        results = Tiling(binned_queries, binned_articles, REQUEST_KEY, tile_size).best(
            kernel, queries.columns, self.k
        )
        if bin_width < self.window:
            unmatched = lookup_join(
                binned_queries,
                materialize(binned_articles.select("cell").distinct()),
                "cell",
                "left_anti",
            )
            threshold = f"ifnull(get(picks, {self.k - 1}).score, 0)"
            oldest_bin = f"floor((read_time - (1 - {threshold}) * {self.window} - 1) / {bin_width})"
            pending_expr = f"if({oldest_bin} < {query_bin} - 1, struct(picks, profile), NULL) AS unsettled"
            results = materialize(
                union_by_name([results, unmatched]).selectExpr(
                    *REQUEST_KEY, output_expr, pending_expr
                )
            )
            pending = results.filter("unsettled IS NOT NULL").select(
                *REQUEST_KEY, "unsettled.*"
            )
            probes = pending.selectExpr(
                *queries.columns,
                f"explode(sequence({oldest_bin}, {query_bin} - 2)) AS cell",
            )
            lookback_tiling = Tiling(
                probes,
                self.articles.selectExpr("*", f"{article_bin} AS cell"),
                REQUEST_KEY,
                tile_size,
            )
            candidates = union_by_name(
                [pending, lookback_tiling.candidates(kernel, queries.columns)]
            ).drop("profile")
            results = union_by_name(
                [
                    results.filter("unsettled IS NULL"),
                    merge_top_k(candidates, self.k).selectExpr(
                        *REQUEST_KEY, output_expr
                    ),
                ]
            )
        else:
            results = results.selectExpr(*REQUEST_KEY, output_expr)
        return results.filter(size(output_col) > 0).select(*REQUEST_KEY, output_col)


def scorable_requests(profiled_requests: DataFrame) -> DataFrame:
    """Return `user_id, read_time, profile` for requests whose profile has a non-zero norm."""
    return profiled_requests.filter(has_nonzero_norm("profile")).selectExpr(
        *REQUEST_KEY, "profile"
    )


def prepare_search(
    profiled_requests: DataFrame, catalogue: Catalogue, k: int, window: int
) -> tuple[DataFrame, ContentSearch]:
    """Materialize the queries and the candidate articles concurrently, so each is computed only once."""
    return run_concurrently(
        profiled_requests.sparkSession,
        partial(materialize, scorable_requests(profiled_requests)),
        partial(ContentSearch.over, catalogue, k, window),
    )


def top_k_fresh_articles(
    profiled_requests: DataFrame,
    catalogue: Catalogue,
    k: int = SLATE_SIZE,
    window: int = FRESH_WINDOW,
    ids_only: bool = False,
) -> DataFrame:
    """Return `user_id, read_time, picks` (or `news_ids`) with up to `k` positive-scoring articles per profiled request."""
    queries, search = prepare_search(profiled_requests, catalogue, k, window)
    return search.best(queries, ids_only=ids_only)


def build_profiled_requests(
    train: DataFrame, test: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Join the requests in `test` to user profiles built from `train`."""
    return lookup_join(
        get_distinct_requests(test),
        build_mean_profiles(train, catalogue).drop("read_count"),
        "user_id",
    )
