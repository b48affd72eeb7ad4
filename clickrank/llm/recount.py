"""Exact counts of the frequent terms of each language in each source, in two scans that shuffle no text.

The first scan computes document frequencies, which determine the vocabulary. Its terms are then mapped to slots
by sharded minimal perfect hashes, which are broadcast. The second scan accumulates counts in a dense array for each
source, and emits slot indices instead of terms.

The broadcast size is capped. If the vocabulary exceeds it, the rarest terms get no slot; tasks emit the terms that
miss the lookup, and a semi join filters them to the vocabulary. The counts are the same either way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from clickrank.core.arrays import slices_by_size, to_arrow_array
from clickrank.core.joins import lookup_join, union_by_name
from clickrank.core.scratch import materialize, materialize_with_metrics
from clickrank.defaults import MAX_BROADCAST_BYTES
from clickrank.llm.batches import SLICE_BYTES, offsets_from_lengths, run_offsets
from clickrank.llm.perfect_hash import PerfectHash, build_shard
from clickrank.llm.terms import LETTERS, tokenize_lowercase
from clickrank.session import get_parallelism

GROUP = ["lang", "source"]

# Broadcast size of one term in bytes, including its pilot and offset.
_SLOT_BYTES = "octet_length(lang) + octet_length(term) + 8"
_TALLIES = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "shard": pa.int32(),
        "slots": pa.list_(pa.int32()),
        "terms": pa.list_(pa.string()),
        "counts": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class RecountLimits:
    """Memory limits. They do not affect the resulting counts.

    Attributes:
        broadcast_bytes: the maximum combined size of all perfect hashes.
        shard_terms: the approximate number of terms per perfect hash shard, each built by one task.
        task_slots: a task flushes and resets its counters once its per-source arrays total this many slots.
    """

    broadcast_bytes: int = MAX_BROADCAST_BYTES
    shard_terms: int = 1 << 14
    task_slots: int = 1 << 24


@dataclass(frozen=True)
class TermCounts:
    """Per-source term frequencies over each language's vocabulary.

    Attributes:
        counts: `lang, source, term, count` for all nonzero counts.
        groups: for every `(lang, source)` pair in the input, including those without terms, the `total` of its counts
            and the size of the language's `vocabulary`.
    """

    counts: DataFrame
    groups: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_documents: int = 3,
        limits: RecountLimits = RecountLimits(),
    ) -> "TermCounts":
        """Count terms in `(lang, source, text)` rows, keeping those in at least `min_documents` rows of a language.

        Terms are runs of letters and non-ASCII characters, with A to Z lowercased. A null in any of the three
        columns is treated as an empty string. Texts are never truncated. Ids and other columns are ignored, so every
        row counts as a document, including duplicates. Empty input produces no groups.
        """
        texts = docs.selectExpr(
            *(f"ifnull(string({name}), '') AS {name}" for name in (*GROUP, "text"))
        )
        doc_freqs = texts.drop("source").mapInArrow(
            _count_doc_frequencies, "lang string, term string, holders bigint"
        )
        doc_freqs = doc_freqs.groupBy("lang", "term").agg(
            F.sum("holders").alias("holders")
        )
        vocabulary, metrics = materialize_with_metrics(
            doc_freqs.where(f"holders >= {min_documents:d}"), size="count(*)"
        )
        counts = materialize(_recount(texts, vocabulary, metrics["size"], limits))

        totals = (
            union_by_name([counts, texts.selectExpr(*GROUP, "0L AS count")])
            .groupBy(*GROUP)
            .sum("count")
        )
        groups = lookup_join(
            totals, vocabulary.groupBy("lang").count(), "lang", "left"
        ).fillna(0)
        return cls(counts, materialize(groups.toDF(*GROUP, "total", "vocabulary")))


def _iter_value_runs(values: pa.Array) -> Iterator[tuple[str, slice]]:
    """Yield each distinct value of a sorted column with its row slice."""
    offsets = run_offsets(values.dictionary_encode().indices.to_numpy())
    return (
        (values[start].as_py(), slice(start, stop)) for start, stop in pairwise(offsets)
    )


def _iter_language_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield sorted single-language batches with their dictionary-encoded terms and per-row term offsets."""
    for batch in batches:
        # Sort only the indices, so that the texts are copied one slice at a time.
        order = pc.sort_indices(
            batch, [(name, "ascending") for name in batch.column_names[:-1]]
        ).to_numpy()
        sizes = pc.binary_length(batch["text"]).to_numpy()[order]
        for lang, lang_slice in _iter_value_runs(batch["lang"].take(order)):
            for chunk in slices_by_size(sizes[lang_slice], SLICE_BYTES):
                rows = batch.take(order[lang_slice][chunk])
                terms, offsets = tokenize_lowercase(rows["text"], LETTERS)
                yield lang, rows, terms.dictionary_encode(), offsets


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for lang, rows, terms, offsets in _iter_language_batches(batches):
        pairs = np.sort(
            np.repeat(np.arange(len(rows)) << 32, np.diff(offsets))
            | terms.indices.to_numpy()
        )
        doc_freqs = np.bincount(pairs[run_offsets(pairs)[:-1]] & 0xFFFFFFFF)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(doc_freqs)),
                "term": terms.dictionary,
                "holders": doc_freqs,
            }
        )


def _build_slot_table(vocabulary: DataFrame, limits: RecountLimits) -> DataFrame:
    """Return `lang, shards, shard, slot, pilot, term` for the most frequent terms that fit the broadcast limit."""

    def assign_slots(shard: pa.Table) -> pa.Table:
        pilots, terms = build_shard(to_arrow_array(shard["term"]))
        slots = {
            "slot": np.arange(len(terms), dtype=np.int32),
            "pilot": pilots,
            "term": terms,
        }
        return pa.table(
            {name: shard[name][: len(terms)] for name in ("lang", "shards", "shard")}
            | slots
        )

    bucketed = vocabulary.selectExpr("lang", "term", "floor(log2(holders)) AS grade")
    # Safe to collect: there are at most 63 log2 frequency buckets.
    buckets = sorted(
        bucketed.groupBy("grade").agg(expr(f"sum({_SLOT_BYTES}) AS size")).collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(row.size for row in buckets)
    broadcast_buckets = [
        row.grade
        for row, size in zip(buckets, cumulative_sizes)
        if size <= limits.broadcast_bytes
    ]
    frequent = bucketed.where(col("grade").isin(broadcast_buckets))
    shards = frequent.groupBy("lang").agg(
        expr(f"int(ceil(count(*) / {limits.shard_terms:d})) AS shards")
    )
    sharded = lookup_join(frequent, materialize(shards), "lang").selectExpr(
        "*", "int(pmod(xxhash64(term), shards)) AS shard"
    )
    schema = "lang string, shards int, shard int, slot int, pilot int, term string"
    return materialize(
        sharded.groupBy("lang", "shard").applyInArrow(assign_slots, schema)
    )


def _perfect_hashes(slot_table: DataFrame) -> dict[str, PerfectHash]:
    slots = slot_table.toArrow().sort_by(
        [(name, "ascending") for name in ("lang", "shard", "slot")]
    )
    hashes = {}
    for lang, lang_slice in _iter_value_runs(to_arrow_array(slots["lang"])):
        # Copy the rows, because a slice would be pickled with the buffers of all languages.
        rows = slots.take(np.arange(lang_slice.start, lang_slice.stop))
        sizes = np.bincount(
            rows["shard"].to_numpy(), minlength=rows["shards"][0].as_py()
        )
        hashes[lang] = PerfectHash(
            offsets_from_lengths(sizes),
            rows["pilot"].to_numpy(),
            to_arrow_array(rows["term"]),
        )
    return hashes


class _SlotCounter:
    """Dense term counts for one source, indexed by the slots of its language."""

    def __init__(self, lang: str, source: str, bounds: np.ndarray):
        self._group, self._bounds = (lang, source), bounds
        self._counts = np.zeros(bounds[-1], np.int64)
        self._touched = []

    def add(self, slots: np.ndarray) -> None:
        self._touched.append(slots[self._counts[slots] == 0].astype(np.int32))
        np.add.at(self._counts, slots, 1)

    def by_shard(self) -> pa.RecordBatch:
        """Return the nonzero counts, one row per shard."""
        updated_slots = np.sort(np.concatenate(self._touched))
        slots = updated_slots[run_offsets(updated_slots)[:-1]]
        shards = self._bounds.searchsorted(slots, "right") - 1
        offsets = run_offsets(shards)
        local_slots = pa.ListArray.from_arrays(offsets, slots - self._bounds[shards])
        counts = pa.ListArray.from_arrays(offsets, self._counts[slots])
        group_cols = ([name] * len(counts) for name in self._group)
        empty_terms = [[]] * len(counts)
        return pa.record_batch(
            [*group_cols, shards[offsets[:-1]], local_slots, empty_terms, counts],
            schema=_TALLIES,
        )


def _count_by_slot(
    batches: Iterator[pa.RecordBatch],
    hashes: dict[str, PerfectHash],
    task_slots: int,
    emit_misses: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial counts by slot. With `emit_misses`, terms without a slot go in rows with a null shard."""
    counters, n_slots = {}, 0
    for lang, rows, terms, offsets in _iter_language_batches(batches):
        slots = (
            hashes[lang].slots(terms.dictionary)
            if lang in hashes
            else np.full(len(terms.dictionary), -1)
        )
        for source, source_slice in _iter_value_runs(rows["source"]):
            term_ids = terms.indices.to_numpy()[
                offsets[source_slice.start] : offsets[source_slice.stop]
            ]
            term_slots = slots[term_ids]
            if emit_misses:
                missed_ids, counts = np.unique(
                    term_ids[term_slots < 0], return_counts=True
                )
                entries = terms.dictionary.take(missed_ids), counts
                lists = (
                    pa.ListArray.from_arrays([0, len(missed_ids)], values)
                    for values in entries
                )
                yield pa.record_batch(
                    [[lang], [source], [None], [[]], *lists], schema=_TALLIES
                )
            if lang not in hashes:
                continue
            if (lang, source) not in counters:
                if n_slots >= task_slots:
                    yield from map(_SlotCounter.by_shard, counters.values())
                    counters, n_slots = {}, 0
                counters[lang, source], n_slots = _SlotCounter(
                    lang, source, hashes[lang].bounds
                ), n_slots + len(hashes[lang].keys)
            counters[lang, source].add(term_slots[term_slots >= 0])
    yield from map(_SlotCounter.by_shard, counters.values())


def _recount(
    texts: DataFrame, vocabulary: DataFrame, size: int, limits: RecountLimits
) -> DataFrame:
    spark = texts.sparkSession
    slot_table = _build_slot_table(vocabulary, limits)
    hashes = _perfect_hashes(slot_table)
    hashes_bc = spark.sparkContext.broadcast(hashes)
    needs_fallback = sum(len(h.keys) for h in hashes.values()) < size

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_by_slot(
            batches, hashes_bc.value, limits.task_slots, needs_fallback
        )

    def sum_counts(df: DataFrame, column: str, *keys: str) -> DataFrame:
        entries = df.selectExpr(
            *keys, f"inline(arrays_zip({column}s, counts)) AS ({column}, count)"
        )
        return entries.groupBy(*keys, column).agg(F.sum("count").alias("count"))

    partial_counts = texts.mapInArrow(count_partition, from_arrow_schema(_TALLIES))
    partial_counts = materialize(partial_counts) if needs_fallback else partial_counts
    # Shuffle the counts as arrays, and include the shard in the partition key to spread a large source across tasks.
    repartitioned = partial_counts.where("shard IS NOT NULL").repartition(
        get_parallelism(spark), *GROUP, "shard"
    )
    counts = lookup_join(
        sum_counts(repartitioned, "slot", *GROUP, "shard"),
        slot_table,
        ["lang", "shard", "slot"],
    )
    if needs_fallback:
        misses = sum_counts(partial_counts.where("shard IS NULL"), "term", *GROUP)
        counts = union_by_name(
            [counts, lookup_join(misses, vocabulary, ["lang", "term"], "left_semi")]
        )
    return counts.select(*GROUP, "term", "count")
