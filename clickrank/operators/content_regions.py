"""Approximate nearest neighbour search for catalogues where even the latest hour is too large to score in full.

Articles are clustered into regions around centres sampled from their normalized vectors. The number of regions
roughly equals the number of fresh articles per region. Each request first probes its nearest regions to set a score
threshold. Articles in any other region lie beyond the hyperplane bisecting that region's centre and the nearest one,
which bounds their cosine similarity. Regions that cannot beat the threshold are pruned, as are articles too old to.

An article only reaches that bound if it lies directly across the hyperplane, which is rare in higher dimensions.
The distance to the hyperplane is therefore scaled by `stretch`. This is the only approximation; scores are exact.

Small request sets are replicated to the regions they probe, which scores the fewest pairs. However, the number of
probes grows with the catalogue. Once the replicas would outnumber the fresh articles, requests are partitioned by
time as in the exact search, and regions are probed within each tile.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from clickrank.core.arrays import (
    index_chunks,
    expand_ranges,
    to_matrix,
    slices_by_size,
    nonzero_indices,
)
from clickrank.core.leaders import TopKAccumulator
from clickrank.core.scratch import materialize
from clickrank.core.tiles import Tiling, merge_top_k
from clickrank.defaults import FRESH_WINDOW, SLATE_SIZE
from clickrank.operators.content import TILE_SIZE, prepare_search, normalize_rows
from clickrank.operators.profiles import Catalogue
from clickrank.operators.reads import REQUEST_KEY

INITIAL_PROBE_REGIONS = 3

_PAIRS_PER_BATCH = 2**16
# Within a tile, score this most recent fraction of the window first, which usually prunes the rest.
_NEWEST_FRACTION = 1 / 16
_PROBES_SCHEMA = (
    "user_id bigint, read_time bigint, profile array<double>, region int, reach double"
)


def approximate_top_k_fresh_articles(
    profiled_requests: DataFrame,
    catalogue: Catalogue,
    k: int = SLATE_SIZE,
    window: int = FRESH_WINDOW,
    stretch: float | None = None,
) -> DataFrame:
    """Approximate `content.top_k_fresh_articles`, trading some recall for speed.

    A `stretch` of 1 is exact; larger values score fewer pairs. The default depends on the vector dimension and
    gives about 97% recall. The driver holds one centre per region, about sqrt(fresh article count) in total.
    """
    queries, search = prepare_search(profiled_requests, catalogue, k, window)
    stretch = stretch or max(math.sqrt(catalogue.size) / 1.9, 1)
    num_regions = math.isqrt(search.busiest) + 1
    vec_hash = xxhash64("vec")
    seeds = (
        search.articles.filter(pmod(vec_hash, lit(num_regions)) < 4)
        .select("vec")
        .distinct()
        .orderBy(vec_hash)
        .limit(num_regions)
    )
    centres = normalize_rows(
        np.array([seed.vec for seed in seeds.collect()] or np.ones((1, catalogue.size)))
    )

    def assign_regions(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(pa.chunked_array([vectors])))
        assignments = [
            (unit_vectors[rows] @ centres.T).argmax(axis=1)
            for rows in index_chunks(len(unit_vectors))
        ]
        return pa.array(np.concatenate(assignments))

    def build_cell_expr(time_col: str) -> str:
        return f"floor({time_col} / {window}) * {len(centres)} + region"

    clustered_articles = materialize(
        search.articles.withColumn("region", arrow_udf(assign_regions, "bigint")("vec"))
    )
    if INITIAL_PROBE_REGIONS * queries.count() > search.busiest:
        kernel = partial(_search_tile, centres=centres, stretch=stretch)
        return replace(search, articles=clustered_articles).best(
            queries, TILE_SIZE, kernel
        )

    binned_articles = clustered_articles.selectExpr(
        "*",
        f"explode(array({build_cell_expr('pub_time')}, {build_cell_expr('pub_time')} + {len(centres)})) AS cell",
    )

    def find_candidates(requests: DataFrame) -> DataFrame:
        probes = materialize(
            requests.mapInArrow(
                partial(_plan_probes, centres=centres, stretch=stretch), _PROBES_SCHEMA
            )
        )
        tiling = Tiling(
            probes.selectExpr("*", f"{build_cell_expr('read_time')} AS cell"),
            binned_articles,
            REQUEST_KEY,
            TILE_SIZE,
        )
        return tiling.candidates(
            partial(_score_probes, k=k, window=window), REQUEST_KEY
        ).filter("size(picks) > 0")

    initial_results = materialize(merge_top_k(find_candidates(queries), k))
    threshold = expr(f"ifnull(get(picks, {k - 1}).score, 0) AS to_beat")
    extra_candidates = find_candidates(
        queries.join(initial_results, REQUEST_KEY, "left").select(
            *queries.columns, threshold
        )
    )
    return merge_top_k(initial_results.unionByName(extra_candidates), k)


def _plan_probes(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray, stretch: float
) -> Iterator[pa.RecordBatch]:
    """Yield initial probes, or follow-up probes if `to_beat` is present. `reach` is the lookback as a window fraction."""
    for batch in batches:
        profiles = normalize_rows(to_matrix(pa.chunked_array([batch["profile"]])))
        for rows in index_chunks(len(profiles)):
            cosines = profiles[rows] @ centres.T
            is_initial = _is_initial_region(cosines)
            if "to_beat" in batch.schema.names:
                max_cosines = np.where(
                    is_initial, 0, _estimate_max_cosines(cosines, centres, stretch)
                )
                lookback = max_cosines - batch["to_beat"].to_numpy()[rows, None]
            else:
                lookback = is_initial.astype(float)
            query_idx, region_idx = nonzero_indices(lookback > 0)
            probes = batch.select([*REQUEST_KEY, "profile"]).take(rows[query_idx])
            probes = probes.append_column("region", pa.array(region_idx, pa.int32()))
            yield probes.append_column(
                "reach", pa.array(lookback[query_idx, region_idx])
            )


def _is_initial_region(cosines: np.ndarray) -> np.ndarray:
    """Return a mask of each request's nearest regions, given its cosine similarities to the centres."""
    remaining = cosines.round(9)
    for _ in range(INITIAL_PROBE_REGIONS):
        remaining[np.arange(len(remaining)), remaining.argmax(axis=1)] = -np.inf
    return remaining == -np.inf


def _estimate_max_cosines(
    cosines: np.ndarray, centres: np.ndarray, stretch: float
) -> np.ndarray:
    """Estimate each request's maximum cosine similarity per region from its similarities to the centres."""
    centre_distances = np.sqrt(
        np.maximum(2 - 2 * centres[cosines.argmax(axis=1)] @ centres.T, 1e-12)
    )
    plane_distances = (cosines.max(axis=1, keepdims=True) - cosines) / centre_distances
    return np.sqrt(np.maximum(1 - np.square(stretch * plane_distances), 0))


def _score_probes(
    visits: pa.Table, articles: pa.Table, k: int, window: int
) -> pa.Table:
    time_order = np.argsort(articles["pub_time"].to_numpy())
    pub_times = articles["pub_time"].to_numpy()[time_order]
    vectors = normalize_rows(to_matrix(articles["vec"]))[time_order]
    read_times = visits["read_time"].to_numpy()
    profiles = normalize_rows(to_matrix(visits["profile"]))
    starts = np.searchsorted(
        pub_times, read_times - np.ceil(visits["reach"].to_numpy() * window)
    )
    stops = np.searchsorted(pub_times, read_times)
    length_order = np.argsort(stops - starts)
    top_k = TopKAccumulator(np.full(len(read_times), k), above=0)
    for chunk in slices_by_size((stops - starts)[length_order], _PAIRS_PER_BATCH):
        range_idx, article_idx = expand_ranges(
            starts[length_order[chunk]], stops[length_order[chunk]]
        )
        probe_idx = length_order[chunk][range_idx]
        scores = (
            np.einsum("ij,ij->i", profiles[probe_idx], vectors[article_idx])
            - (read_times[probe_idx] - pub_times[article_idx]) / window
        )
        top_k.offer_pairs(chunk.start + range_idx, time_order[article_idx], scores)
    return (
        visits.select(REQUEST_KEY)
        .take(length_order)
        .append_column("picks", top_k.picks(articles["news_id"]))
    )


def _search_tile(
    queries: pa.Table,
    articles: pa.Table,
    centres: np.ndarray,
    stretch: float,
    k: int,
    window: int,
) -> pa.Table:
    """Add `picks` to each request in a tile by probing the regions of the tile's articles."""
    read_times = queries["read_time"].to_numpy()
    profiles = normalize_rows(to_matrix(queries["profile"]))
    order = np.lexsort((articles["pub_time"].to_numpy(), articles["region"].to_numpy()))
    pub_times = articles["pub_time"].to_numpy()[order]
    vectors = normalize_rows(to_matrix(articles["vec"]))[order]
    # Combine region and publication time into one sort key, so each probe is a contiguous range scan.
    min_pub_time = pub_times.min()
    span = np.ptp(pub_times) + 1
    sort_keys = articles["region"].to_numpy()[order] * span + (pub_times - min_pub_time)
    top_k = TopKAccumulator(np.full(len(read_times), k), above=0)
    initial_max_age = math.ceil(_NEWEST_FRACTION * window)

    def probe_regions(
        query_idx: np.ndarray,
        region_idx: np.ndarray,
        min_age: int,
        max_age: np.ndarray | int,
    ) -> None:
        starts, stops = (
            np.searchsorted(
                sort_keys,
                region_idx * span
                + (read_times[query_idx] - min_pub_time - age).clip(0, span),
            )
            for age in (np.ceil(np.maximum(max_age, min_age)).astype(np.int64), min_age)
        )
        for chunk in slices_by_size(stops - starts, _PAIRS_PER_BATCH):
            range_idx, article_idx = expand_ranges(starts[chunk], stops[chunk])
            pair_query_idx = query_idx[chunk][range_idx]
            cosines = np.einsum(
                "ij,ij->i",
                profiles.take(pair_query_idx, axis=0),
                vectors.take(article_idx, axis=0),
            )
            top_k.offer_pairs(
                pair_query_idx,
                order[article_idx],
                cosines
                - (read_times[pair_query_idx] - pub_times[article_idx]) / window,
            )

    for rows in index_chunks(len(read_times)):
        centre_cosines = profiles[rows] @ centres.T
        is_initial = _is_initial_region(centre_cosines)
        query_idx, region_idx = nonzero_indices(is_initial)
        probe_regions(rows[query_idx], region_idx, 0, initial_max_age)
        probe_regions(
            rows[query_idx],
            region_idx,
            initial_max_age,
            (1 - top_k.bar(rows))[query_idx] * window,
        )
        lookback = (
            np.where(
                is_initial, 0, _estimate_max_cosines(centre_cosines, centres, stretch)
            )
            - top_k.bar(rows)[:, None]
        )
        query_idx, region_idx = nonzero_indices(lookback > 0)
        probe_regions(
            rows[query_idx], region_idx, 0, lookback[query_idx, region_idx] * window
        )
    return queries.append_column("picks", top_k.picks(articles["news_id"]))
