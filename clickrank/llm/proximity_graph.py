"""A flat proximity graph with robust pruning over the unit vectors of one shard, and greedy beam search on it.

A graph is a matrix with one row of neighbour indices per vector, padded with the number of vectors as a sentinel.
Searches are vectorized across each batch of queries.
"""

import numpy as np

from clickrank.core.arrays import index_chunks, matches, nonzero_indices
from clickrank.llm.batches import run_offsets

_ENTRY_POINTS = 8
_LLOYD_STEPS = 5
# A candidate is pruned if a selected neighbour is this many times closer to it than the vector itself is.
_PRUNING_FACTOR = 1.2


def cluster_centres(
    vectors: np.ndarray, max_clusters: int, threshold: float
) -> np.ndarray:
    """Return up to `max_clusters` spherical k-means centres, deduplicated to avoid splitting near-duplicate groups."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:max_clusters]]
    for _ in range(_LLOYD_STEPS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = (nearest == np.arange(len(centres))[:, None]).astype(
            vectors.dtype
        ) @ vectors + 1e-3 * centres
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centres = centres[~np.triu(centres @ centres.T >= threshold, 1).any(axis=0)]
    return centres


def medoids(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the search entry points: the index of the vector nearest to each of a few cluster centres."""
    return np.unique(
        (vectors @ cluster_centres(vectors, _ENTRY_POINTS, threshold).T).argmax(axis=0)
    )


def build_graph(
    vectors: np.ndarray, entry_points: np.ndarray, degree: int, beam_width: int
) -> np.ndarray:
    """Build the graph in batches of increasing size: search for candidates, prune them, and add reverse edges."""
    size = len(vectors)
    graph = np.full((size, degree), size)
    graph[entry_points] = robust_prune(
        vectors, entry_points, np.tile(entry_points, (len(entry_points), 1)), degree
    )
    pending = np.random.default_rng(0).permutation(
        np.setdiff1d(np.arange(size), entry_points)
    )
    while len(pending):
        batch, pending = np.split(pending, [min(size - len(pending), size // 6 + 1)])
        beam, _ = greedy_search(
            vectors, graph, batch, np.tile(entry_points, (len(batch), 1)), beam_width
        )
        graph[batch] = robust_prune(
            vectors,
            batch,
            np.hstack([beam, np.tile(entry_points, (len(batch), 1))]),
            degree,
        )
        rows, columns = nonzero_indices(graph[batch] < size)
        sources = batch[rows]
        targets = graph[batch[rows], columns]
        closest_first = np.argsort(
            -cosines(vectors, sources, targets[:, None])[:, 0], kind="stable"
        )
        incoming = neighbour_matrix(
            targets[closest_first], sources[closest_first], size, degree
        )
        affected = np.unique(targets)
        graph[affected] = robust_prune(
            vectors, affected, np.hstack([graph[affected], incoming[affected]]), degree
        )
    return graph


def neighbour_matrix(
    sources: np.ndarray, targets: np.ndarray, size: int, degree: int
) -> np.ndarray:
    """Convert an edge list to a padded neighbour matrix, keeping the first `degree` edges of each source."""
    order = np.argsort(sources, kind="stable")
    offsets = run_offsets(sources[order])
    ranks = np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets))
    order = order[ranks < degree]
    ranks = ranks[ranks < degree]
    graph = np.full((size, ranks.max(initial=0) + 1), size)
    graph[sources[order], ranks] = targets[order]
    return graph


def cosines(
    vectors: np.ndarray, rows: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the cosine similarities between each of `rows` and its row of `candidates`, with -inf for padding."""
    products = (vectors.take(candidates, axis=0, mode="clip") @ vectors[rows, :, None])[
        :, :, 0
    ]
    return np.where(candidates < len(vectors), products, -np.inf)


def robust_prune(
    vectors: np.ndarray, rows: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to `degree` neighbours per row: keep the nearest candidate, prune those it occludes, and repeat."""
    size = len(vectors)
    neighbours = np.full((len(rows), degree), size)
    for chunk in index_chunks(len(rows)):
        pool = np.where(candidates[chunk] == rows[chunk, None], size, candidates[chunk])
        scores = cosines(vectors, rows[chunk], pool)
        points = vectors.take(pool, axis=0, mode="clip")
        # The squared distance between unit vectors is proportional to 1 - cosine similarity.
        occludes = (
            _PRUNING_FACTOR**2 * (1 - points @ points.transpose(0, 2, 1))
            <= 1 - scores[:, None, :]
        )
        occludes |= pool[:, :, None] == pool[:, None, :]
        chunk_rows = np.arange(len(chunk))
        for rank in range(degree):
            best = scores.argmax(axis=1)
            neighbours[chunk, rank] = np.where(
                scores[chunk_rows, best] > -np.inf, pool[chunk_rows, best], size
            )
            scores[occludes[chunk_rows, best]] = -np.inf
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam_width` nearest neighbours that beam search finds per query, and their cosine similarities."""
    size = len(vectors)
    shape = (len(queries), beam_width)
    visited = np.zeros((len(queries), size + 1), bool)
    beam = np.full(shape, size)
    scores = np.full(shape, -np.inf, vectors.dtype)
    in_frontier = np.zeros(shape, bool)
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        candidates = np.where(visited[active[:, None], candidates], size, candidates)
        visited[active[:, None], candidates] = True
        merged = np.hstack(
            [scores[active], cosines(vectors, queries[active], candidates)]
        )
        best = (
            np.argsort(-merged, axis=1, kind="stable")[:, :beam_width]
            + np.arange(len(active))[:, None] * merged.shape[1]
        )
        scores[active] = merged.take(best)
        beam[active] = np.hstack([beam[active], candidates]).take(best)
        in_frontier[active] = np.hstack([in_frontier[active], candidates < size]).take(
            best
        )
        active = active[in_frontier[active].any(axis=1)]
        closest = in_frontier[active].argmax(axis=1)
        in_frontier[active, closest] = False
        candidates = graph[beam[active, closest]]
    return beam, scores


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    threshold: float,
) -> np.ndarray:
    """Return a boolean matrix of the neighbours found for each vector with cosine similarity at least `threshold`.

    A greedy search from the medoids and the query's own node finds the initial candidates. From there the beam width
    no longer applies: every vector in range is expanded, so a vector may have any number of matches. This phase also
    follows reverse edges, because in a dense cluster of near duplicates nearly all edges point to a few hubs.
    """
    size = len(vectors)
    sources, columns = nonzero_indices(graph < size)
    targets = graph[sources, columns]
    sources, targets = np.divmod(
        np.union1d(sources * size + targets, targets * size + sources), size
    )
    is_match = np.zeros((size, size), bool)
    for queries in index_chunks(size):
        self_entries = np.where(np.isin(queries, entry_points), size, queries)
        entries = np.column_stack(
            [np.tile(entry_points, (len(self_entries), 1)), self_entries]
        )
        beam, scores = greedy_search(vectors, graph, queries, entries, beam_width)
        rows, columns = nonzero_indices(beam < size)
        frontier = beam[rows, columns]
        visited = np.zeros((len(queries), size), bool)
        visited[rows, frontier], is_match[queries[rows], frontier] = (
            True,
            scores[rows, columns] >= threshold,
        )
        while len(rows):
            is_candidate, (frontier_indices, edges) = np.zeros_like(visited), matches(
                sources, frontier
            )
            is_candidate[rows[frontier_indices], targets[edges]] = True
            rows, frontier = nonzero_indices(is_candidate & ~visited)
            visited |= is_candidate
            in_range = pair_cosines(vectors, queries[rows], frontier) >= threshold
            rows = rows[in_range]
            frontier = frontier[in_range]
            is_match[queries[rows], frontier] = True
    return is_match


def pair_cosines(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each index pair, in the dtype of `vectors`."""
    products = np.empty(len(left), vectors.dtype)
    for chunk in index_chunks(len(left), 2048):
        products[chunk] = np.einsum(
            "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
        )
    return products
