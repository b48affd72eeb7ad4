"""Incremental top-k selection for the queries in a tile."""

import numpy as np
import pyarrow as pa

from clickrank.core.arrays import nonzero_indices, to_arrow_array
from clickrank.defaults import SCORE_DECIMALS

# Larger than any tile's article count, but small enough for a packed key to be exactly representable as a double.
_MAX_POSITIONS = 2**22


class TopKAccumulator:
    """Track the top-k articles per query, ordered by rounded score descending, then by id ascending.

    Queries and articles are identified by their row index in the tile, where articles are sorted by id. The score
    and index are packed into a single sort key, so a plain partial sort also breaks ties.

    Args:
        k_per_query: the maximum number of results for each query.
        above: exclusive lower bound on scores, either a scalar or one value per query.
    """

    def __init__(
        self,
        k_per_query: np.ndarray,
        above: float | np.ndarray = -np.inf,
        decimals: int = SCORE_DECIMALS,
    ):
        self._k = int(k_per_query.max())
        self._above = np.broadcast_to(above, len(k_per_query))
        self._scale = 10.0**decimals
        # Pad the unused slots of queries with a smaller k with +inf.
        self._keys = np.where(
            np.arange(self._k) < k_per_query[:, None], -np.inf, np.inf
        )

    def bar(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the score threshold an article must exceed to enter each query's top k, allowing for ties."""
        return np.maximum(
            self._scores(self._keys[query_indices].min(axis=1)) - 1 / self._scale,
            self._above[query_indices],
        )

    def contenders(
        self,
        query_indices: np.ndarray,
        approx_scores: np.ndarray,
        max_error: float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of top-k candidates, given scores accurate to within `max_error`."""
        num_groups = min(max(4 * self._k, 32), approx_scores.shape[1])
        grouped_scores = approx_scores[
            :, : approx_scores.shape[1] // num_groups * num_groups
        ].reshape(len(query_indices), -1, num_groups)
        # The k-th highest score of a subset is a lower bound on the k-th highest score overall.
        lower_bounds = np.hstack(
            [
                self._scores(self._keys[query_indices]),
                grouped_scores.max(axis=1) - max_error,
            ]
        )
        thresholds = np.maximum(
            np.partition(lower_bounds, -self._k, axis=1)[:, -self._k] - 2 / self._scale,
            self._above[query_indices],
        )
        return nonzero_indices(
            approx_scores
            > (thresholds - max_error).astype(approx_scores.dtype)[:, None]
        )

    def offer(
        self, query_indices: np.ndarray, article_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top k from a score matrix with one row per query. Unscored pairs are marked with -inf."""
        if len(article_indices) <= 16 * self._k:
            self._admit(query_indices, self._packed(article_indices, scores))
        else:
            rows, cols = self.contenders(query_indices, scores)
            self.offer_pairs(
                query_indices[rows], article_indices[cols], scores[rows, cols]
            )

    def offer_pairs(
        self, query_indices: np.ndarray, article_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top k from (query, article, score) triples, which must be sorted by query."""
        is_group_start = np.diff(query_indices, prepend=-1) > 0
        group_starts = np.flatnonzero(is_group_start)
        group_indices = np.cumsum(is_group_start) - 1
        offsets = np.arange(len(query_indices)) - group_starts[group_indices]
        keys = np.full((len(group_starts), offsets.max(initial=0) + 1), -np.inf)
        keys[group_indices, offsets] = self._packed(article_indices, scores)
        self._admit(query_indices[group_starts], keys)

    def picks(self, news_ids: pa.ChunkedArray) -> pa.Array:
        """Return each query's list of `news_id, score` structs, highest score first."""
        keys = np.sort(self._keys, axis=1)[:, ::-1]
        scores = self._scores(keys)
        valid_mask = (scores > self._above[:, None]) & (scores < np.inf)
        article_indices = (-keys[valid_mask] % _MAX_POSITIONS).astype(np.int64)
        # Adding zero normalizes -0.0 to 0.0.
        field_arrays = [
            to_arrow_array(news_ids).take(article_indices),
            pa.array(scores[valid_mask] + 0.0),
        ]
        offsets = np.append(0, np.cumsum(valid_mask.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(field_arrays, ["news_id", "score"])
        )

    def _packed(self, article_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.rint(scores * self._scale) * _MAX_POSITIONS - article_indices

    def _scores(self, keys: np.ndarray) -> np.ndarray:
        return np.ceil(keys / _MAX_POSITIONS) / self._scale

    def _admit(self, query_indices: np.ndarray, keys: np.ndarray) -> None:
        self._keys[query_indices] = np.partition(
            np.hstack([self._keys[query_indices], keys]), -self._k, axis=1
        )[:, -self._k :]
