"""Pack documents into training sequences so that each sequence holds lexically similar documents.

A long document first fills whole sequences of its own. The remaining tokens of all documents are packed in rounds:

1. In the first few rounds, short unused documents seed as many sequences as the tokens require. They are rarely
   another document's top neighbour, so they only end up with related documents by acting as queries. Length
   correlates with text type, so lengths are bucketed by powers of two, and ordering each bucket by a hash of the id
   spreads the seeds across all types.
2. Each shard of the BM25 index retrieves the top unused neighbours of every open sequence, and the candidate lists
   are merged. A large index is searched in waves of shards, and a wave emits only candidates that score at least as
   high as the current k-th best.
3. Sequences are split into groups of bounded size, and each document is assigned to the group where it ranks highest.
4. Within a group, sequences take their next unused candidate in round-robin order. The last document is split at the
   end of the window, and its remainder stays available. A sequence that runs out of candidates queries again in the
   next round.

The open sequences and the unused documents are tables that are rewritten every round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, collect_list, lit, struct

from clickrank.core.arrays import nonzero_indices
from clickrank.core.ordered import add_row_number, add_running_aggregates
from clickrank.core.ranking import first_row_per_group, top_k
from clickrank.core.scratch import (
    freeing_shuffles,
    iterate_with_cleanup,
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
    create_scratch_dir,
)
from clickrank.llm.batches import to_binary_array
from clickrank.llm.bm25 import CorpusStats, top_k_neighbours, unpack_binary_column
from clickrank.llm.corpus import select_doc_texts
from clickrank.llm.packing_inputs import EncodedCorpus
from clickrank.llm.word_encoder import ID_TYPE
from clickrank.session import run_concurrently
from clickrank.sources import tables
from clickrank.sources.incremental import AppendTable

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

# Fraction of the sequences still needed that each of the first rounds opens. Opening them gradually lets later seeds
# come from the text types that remain.
OPENING_SHARES = (0.5, 0.5, 1)
# Candidates per unused document in a round, and candidates per group. The total is rounded up to whole groups.
OFFERS_PER_DOCUMENT, OFFERS_PER_GROUP = 6, 1 << 18
# Sequences competing for the same few documents would be filled one at a time. So once all are open, each round that
# places less than this fraction of the remaining tokens reduces the number of leading score bits compared, which lets
# the tie-breaker diversify the candidates.
BRISK_SHARE, SCORE_BITS = 0.25, (31, 3, 0)
# Each tile keeps a copy of its shard and its query band on disk until its wave ends. A wave is therefore limited to one
# tile per core, or about this many per index shard, although the total tile count is quadratic in the corpus size.
_WAVE_TILES_PER_SHARD = 0.25

_PLACE = ["doc_id", "start", "length", "sequence_id", "offset"]
_PLACES = ", ".join(f"{name} bigint" for name in _PLACE)
_OPEN = "pool bigint, sequence_id bigint, room bigint, query array<struct<term: int, holders: bigint>>"
_UNUSED = [
    "pool",
    "doc_id",
    "doc_tokens",
    "turn",
    "rest",
    "n_terms",
    "n_postings",
    "terms",
    "repeats",
]
_UNUSED_SUMS = {"docs": "1", "ids": "rest", "index_bytes": "6 * n_postings + 256"}
_OPEN_SUMS = {"sequences": "1", "query_bytes": "12 * size(query) + 64"}
_OFFERS = "sequence_id bigint, room bigint, doc_id bigint, doc_tokens bigint, rest bigint, key bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 48 << 20,
    pools: int = 1,
) -> DataFrame:
    """Split each document's token ids into pieces and place each piece in a sequence of at most `window` tokens.

    Documents are encoded with the `tokenizers` file at `tokenizer_path` and terminated with `end_id`. Every token
    belongs to exactly one piece, and the total padding per pool is less than one window. Equal scores, and seeds
    without neighbours, are resolved by a deterministic tie-breaker, so the result does not depend on partitioning.
    A duplicate is a document's best neighbour, so deduplicate the corpus first.

    A null or empty text encodes to just `end_id`. Texts are never truncated and span as many sequences as needed.
    Rows with a null id are dropped and the rest are deduplicated by id (`deduplicate_by_id`). Other columns are
    ignored, and empty input produces empty output.

    Args:
        shard_bytes: approximate size of the index shard, and of the queries, held by one task. Does not affect
            the result.
        pools: number of pools to hash-partition the documents into by id. A seed is scored against all unused
            documents in its pool, so runtime is quadratic in the pool size. A single pool is an exact search of
            the whole corpus. With one pool per few gigabytes, runtime is linear in the corpus size, and terms
            are still weighted by corpus-wide statistics.

    Returns:
        One row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens` tokens, `sequence_id`
        (without gaps in one pool), `offset` in that sequence, and `ids` as little-endian unsigned 32-bit integers.
    """
    if window < 1 or pools < 1:
        raise ValueError(
            "A sequence needs room for at least one id, and the documents at least one pool."
        )
    spark = docs.sparkSession
    with freeing_shuffles(spark):
        corpus = EncodedCorpus.of(select_doc_texts(docs), tokenizer_path, end_id)
        placements = materialize_with_cleanup(
            spark, partial(_assign_placements, corpus, window, shard_bytes, pools)
        )

    placements_by_doc = placements.groupBy("doc_id").agg(
        collect_list(struct(*_PLACE[1:])).alias("places")
    )
    ids_expr = (
        "substring(ids, int(at.start * id_bytes + 1), int(at.length * id_bytes)) AS ids"
    )
    piece_expr = f"struct(at.start, at.length, doc_tokens, at.sequence_id, at.offset, {ids_expr})"
    placed_docs = corpus.docs.join(placements_by_doc, "doc_id")
    pieces = placed_docs.selectExpr(
        "doc_id", f"inline(transform(places, at -> {piece_expr}))", "id_bytes"
    )
    return pieces.mapInArrow(_upcast_token_ids, PIECES)


def _upcast_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        narrow_ids, offsets = unpack_binary_column(
            batch["ids"], np.dtype(f"<u{batch['id_bytes'][0]}")
        )
        wide_ids = to_binary_array(narrow_ids.astype(ID_TYPE), offsets).cast(
            pa.binary()
        )
        yield batch.drop_columns(["ids", "id_bytes"]).append_column("ids", wide_ids)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Concatenate pieces into sequences, padded to `window` unless their length is a power of two.

    Returns:
        One row per sequence: `sequence_id`, `n_tokens` before padding, the `doc_ids` and `offsets` of its pieces
        (where a trainer may reset attention), and `ids` in the same encoding as the pieces.
    """
    parts = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    padded_length = f"if(bit_count(n_tokens) = 1, n_tokens, {window:d})"
    concatenated_ids = "aggregate(parts.ids, X'', (done, ids) -> concat(done, ids))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        f"rpad({concatenated_ids}, int(4 * {padded_length}), X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
    )


@dataclass(frozen=True)
class _Round:
    """State of one packing round.

    `open` holds the unfilled sequences with their remaining capacity (`room`) and `query`. `unused` holds the
    documents with their count of unplaced tokens (`rest`). `figures` holds the totals of both tables, the number of
    `pools`, and the count of sequence numbers already allocated (`taken`).
    """

    open: DataFrame
    unused: DataFrame
    figures: dict
    shard_bytes: int

    @property
    def shards(self) -> int:
        """The number of shards across all pools, which is also the file count for the round's tables."""
        num_cores = self.open.sparkSession.sparkContext.defaultParallelism
        return max(math.ceil(self.figures["index_bytes"] / self.shard_bytes), num_cores)

    @property
    def groups(self) -> int:
        """The number of groups in which candidates are allocated."""
        return math.ceil(OFFERS_PER_DOCUMENT * self.figures["docs"] / OFFERS_PER_GROUP)

    def seeded(
        self, corpus: EncodedCorpus, window: int, share: float
    ) -> tuple[DataFrame, "_Round"]:
        """Open a `share` of the sequences each pool still needs, and return the seed placements and updated round."""
        order_cols = ["turn", "doc_id"]
        pools = self.figures["pools"]
        num_allocated = self.figures["taken"]
        surplus = (
            self.unused.select("pool", "rest")
            .union(self.open.selectExpr("pool", "-room"))
            .groupBy("pool")
        )
        seed_counts = surplus.agg(
            F.expr(
                f"ceil({share} * ((sum(rest) + {window - 1:d}) div {window:d})) AS needed"
            )
        )
        # Both broadcast tables have only one row per pool.
        seeds = add_row_number(
            self.unused.drop("terms", "repeats"), ["pool"], order_cols, "number"
        )
        seeds = seeds.join(broadcast(seed_counts), "pool").filter("number <= needed")
        seeds = seeds.selectExpr(
            "*", f"({num_allocated} + number - 1) * {pools} + pool AS sequence_id"
        ).coalesce(self.shards)
        seeds, seed_metrics = materialize_with_metrics(
            seeds,
            taken=f"{num_allocated} + ifnull(max(number), 0)",
            **_sum_exprs(_UNUSED_SUMS),
        )
        last_seeds = seeds.groupBy("pool").agg(
            F.max(struct(*order_cols)).alias("last_seed")
        )
        docs = self.unused.join(broadcast(last_seeds), "pool", "left")
        is_seed = coalesce(struct(*order_cols) <= col("last_seed"), lit(False))

        seed_queries = seeds.join(
            corpus.queries(docs.filter(is_seed)), "doc_id", "left"
        )
        columns = (
            "pool",
            "sequence_id",
            f"{window:d} - rest AS room",
            "ifnull(query, array()) AS query",
        )
        open_sequences = self.open.unionByName(
            seed_queries.selectExpr(*columns)
        ).coalesce(self.shards)
        open_sequences, open_metrics = materialize_with_metrics(
            open_sequences, **_sum_exprs(_OPEN_SUMS)
        )
        unused_metrics = {
            name: self.figures[name] - seed_metrics.pop(name) for name in _UNUSED_SUMS
        }
        placements = seeds.selectExpr(
            "*", "doc_tokens - rest AS start", "rest AS length", "0 AS offset"
        )
        unused = docs.filter(~is_seed).select(*_UNUSED)
        return placements, replace(
            self,
            open=open_sequences,
            unused=unused,
            figures=self.figures | open_metrics | unused_metrics | seed_metrics,
        )

    def lists(self, statistics: CorpusStats, bits: int) -> DataFrame:
        """Return each open sequence's top unused neighbours across all shards of its pool, with their `rank`."""
        metrics = self.figures
        num_cores = self.open.sparkSession.sparkContext.defaultParallelism
        k = math.ceil(self.groups * OFFERS_PER_GROUP / metrics["sequences"])
        pools = metrics["pools"]
        shards_per_pool = math.ceil(self.shards / pools)
        candidate_bytes = (
            16 * metrics["sequences"] * min(k, metrics["docs"] / self.shards)
        )
        num_bands = math.ceil(
            (metrics["query_bytes"] + candidate_bytes) / self.shard_bytes / pools
        )
        tiles_per_wave = num_cores * max(
            round(_WAVE_TILES_PER_SHARD * self.shards / num_cores), 1
        )
        shards_per_wave = min(
            max(tiles_per_wave // (pools * num_bands), 1), shards_per_pool
        )
        num_waves = math.ceil(shards_per_pool / shards_per_wave)
        num_tasks = min(pools * shards_per_wave * num_bands, 64 * num_cores)

        def search_tile(seeds: pa.Table, docs: pa.Table) -> pa.Table:
            if not len(seeds) or not len(docs):
                return pa.table({})
            docs = docs.sort_by("doc_id")
            min_keys = seeds["floor"].to_numpy()
            # Otherwise Arrow retains its freed memory on top of what NumPy is about to allocate.
            pa.default_memory_pool().release_unused()
            neighbours, keys = top_k_neighbours(
                seeds, docs, statistics, k, bits, min_keys
            )
            seed_idx, neighbour_idx = nonzero_indices(keys >= min_keys[:, None])
            sequence_rows = seeds.select(["sequence_id", "room"]).take(seed_idx)
            doc_rows = docs.select(["doc_id", "doc_tokens", "rest"]).take(
                neighbours[seed_idx, neighbour_idx]
            )
            names = [*sequence_rows.column_names, *doc_rows.column_names, "key"]
            return pa.table(
                [
                    *sequence_rows.columns,
                    *doc_rows.columns,
                    keys[seed_idx, neighbour_idx],
                ],
                names,
            )

        def group_by_tile(df: DataFrame, *key_exprs: str):
            tile_expr = f"(pool * {num_bands} + band) * {shards_per_wave} + shard"
            tiled = df.selectExpr("*", *key_exprs).selectExpr(
                "*", f"{tile_expr} AS tile", f"int(tile % {num_tasks}) AS task"
            )
            return (
                tiled.drop("pool", "band", "shard")
                .repartitionById(num_tasks, "task")
                .groupBy("task", "tile")
            )

        def search_wave(wave: int, queries: DataFrame) -> DataFrame:
            shard_expr = f"pmod(xxhash64(doc_id, pool), {shards_per_pool})"
            first_shard = wave * shards_per_wave
            wave_shards_expr = _each(
                min(shards_per_wave, shards_per_pool - first_shard), "shard"
            )
            seeds = group_by_tile(
                queries,
                f"pmod(xxhash64(sequence_id), {num_bands}) AS band",
                wave_shards_expr,
            )
            docs = self.unused.filter(f"{shard_expr} div {shards_per_wave} = {wave}")
            docs = group_by_tile(
                docs, f"{shard_expr} - {first_shard} AS shard", _each(num_bands, "band")
            )
            return seeds.cogroup(docs).applyInArrow(search_tile, _OFFERS)

        def search_all_waves() -> DataFrame:
            select_top_k = partial(
                top_k, keys=["sequence_id"], order="key DESC, doc_id", k=k
            )
            candidates = select_top_k(
                search_wave(0, self.open.selectExpr("*", "0L AS floor"))
            )
            for wave, _ in zip(range(1, num_waves), iterate_with_cleanup()):
                candidates = materialize(candidates)
                cutoffs = candidates.filter(f"rank = {k}").selectExpr(
                    "sequence_id", "key AS floor"
                )
                queries = self.open.join(cutoffs, "sequence_id", "left").withColumn(
                    "floor", F.expr("ifnull(floor, 0)")
                )
                candidates = select_top_k(
                    candidates.drop("rank").unionByName(search_wave(wave, queries))
                )
            return candidates

        return (
            materialize_with_cleanup(self.open.sparkSession, search_all_waves)
            if num_waves > 1
            else search_all_waves()
        )

    def after(self, taken: DataFrame) -> "_Round":
        """Return the next round's state after applying the placements in `taken`."""

        def subtract_placed(
            df: DataFrame, key: str, amount_col: str, sums: dict
        ) -> tuple[DataFrame, dict]:
            with_used = df.join(
                taken.groupBy(key).agg(F.sum("length").alias("used")), key, "left"
            )
            remaining = with_used.withColumn(
                amount_col, F.expr(f"{amount_col} - ifnull(used, 0)")
            ).drop("used")
            return materialize_with_metrics(
                remaining.filter(f"{amount_col} > 0").coalesce(self.shards),
                "zstd",
                **_sum_exprs(sums),
            )

        (still_open, open_metrics), (unused, unused_metrics) = run_concurrently(
            taken.sparkSession,
            partial(subtract_placed, self.open, "sequence_id", "room", _OPEN_SUMS),
            partial(subtract_placed, self.unused, "doc_id", "rest", _UNUSED_SUMS),
        )
        return replace(
            self,
            open=still_open,
            unused=unused,
            figures=self.figures | open_metrics | unused_metrics,
        )


def _sum_exprs(exprs: dict) -> dict:
    return {name: f"ifnull(sum({expr}), 0)" for name, expr in exprs.items()}


def _each(count: int, name: str) -> str:
    return f"explode(sequence(0, {count - 1})) AS {name}"


def _allocate_round(lists: DataFrame, groups: int, window: int) -> DataFrame:
    """Return one round's placements. Candidates are allocated by rank, then by descending tie-breaker."""

    def allocate_group(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(
            [(name, "ascending") for name in ("rank", "delay", "sequence_id")]
        ).to_pydict()
        capacity = dict(zip(candidates["sequence_id"], candidates["room"]))
        remaining = dict(zip(candidates["doc_id"], candidates["rest"]))
        placements = []
        for sequence_id, doc_id, doc_tokens in zip(
            candidates["sequence_id"], candidates["doc_id"], candidates["doc_tokens"]
        ):
            if length := min(capacity[sequence_id], remaining[doc_id]):
                placements.append(
                    (
                        doc_id,
                        doc_tokens - remaining[doc_id],
                        length,
                        sequence_id,
                        window - capacity[sequence_id],
                    )
                )
                capacity[sequence_id] -= length
                remaining[doc_id] -= length
        return pa.table(list(zip(*placements)), _PLACE)

    claim_expr = f"struct(rank, -(key % {1 << 32}) AS delay, sequence_id, room)"
    doc_claims = lists.groupBy(
        F.expr(f"sequence_id % {groups:d} AS group"), "doc_id", "doc_tokens", "rest"
    )
    doc_claims = doc_claims.agg(
        F.expr(f"collect_list({claim_expr}) AS claims")
    ).selectExpr("*", "array_min(claims) AS best")
    assigned = first_row_per_group(doc_claims, ["doc_id"], "best").selectExpr(
        "group", "doc_id", "doc_tokens", "rest", "inline(claims)"
    )
    return assigned.groupBy("group").applyInArrow(allocate_group, _PLACES)


def _assign_placements(
    corpus: EncodedCorpus, window: int, shard_bytes: int, pools: int
) -> DataFrame:
    """Compute the placement of every piece.

    The loop terminates because the open sequences eventually have capacity for all unplaced tokens, and every
    round places some of them.
    """
    spark = corpus.docs.sparkSession
    placements = AppendTable(spark, create_scratch_dir(spark, "places"), _PLACES)
    docs = corpus.docs.selectExpr(
        "*",
        f"pmod(xxhash64(doc_id), {pools:d}) AS pool",
        f"doc_tokens % {window:d} AS rest",
    )
    starts_expr = f"explode(sequence(0L, doc_tokens - {window:d}, {window:d})) AS start"
    full_windows = docs.filter(f"doc_tokens >= {window:d}").selectExpr(
        "pool", "doc_id", starts_expr
    )
    full_windows = add_row_number(full_windows, ["pool"], ["doc_id", "start"], "number")
    sequence_id_expr = f"(number - 1) * {pools:d} + pool AS sequence_id"
    full_windows = full_windows.selectExpr(
        "*", f"{window:d} AS length", sequence_id_expr, "0 AS offset"
    )
    (num_allocated,) = (
        placements.append(full_windows)
        .selectExpr(f"ifnull(max(sequence_id) div {pools:d} + 1, 0)")
        .first()
    )

    seed_order_expr = "shiftleft(bigint(length(bin(doc_tokens))), 32) + shiftrightunsigned(xxhash64(doc_id), 32) AS turn"
    unused = docs.filter("rest > 0").selectExpr("*", seed_order_expr).select(*_UNUSED)
    totals = (
        unused.selectExpr(
            *(f"{sql} AS {name}" for name, sql in _sum_exprs(_UNUSED_SUMS).items())
        )
        .first()
        .asDict()
    )
    state = _Round(
        tables.empty(spark, _OPEN),
        unused,
        totals | {"pools": pools, "taken": num_allocated},
        shard_bytes,
    )
    slow_rounds = 0
    for round_idx in iterate_with_cleanup():
        if round_idx < len(OPENING_SHARES) and state.figures["ids"]:
            seeds, state = state.seeded(corpus, window, OPENING_SHARES[round_idx])
            placements.append(seeds)
        if not (remaining_tokens := state.figures["ids"]):
            return placements.read()
        candidates = state.lists(
            corpus.statistics, SCORE_BITS[min(slow_rounds, len(SCORE_BITS) - 1)]
        )
        state = state.after(
            placements.append(
                _allocate_round(candidates, state.groups, window).coalesce(state.shards)
            )
        )
        if (
            round_idx + 1 >= len(OPENING_SHARES)
            and state.figures["ids"] > (1 - BRISK_SHARE) * remaining_tokens
        ):
            slow_rounds += 1
