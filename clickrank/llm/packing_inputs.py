"""Compute each document's token ids and search terms during the text scan, and materialize them once."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from tokenizers import Tokenizer
from xxhash import xxh32_intdigest

from clickrank.core.joins import lookup_join
from clickrank.core.scratch import materialize, materialize_with_metrics
from clickrank.llm.batches import (
    offsets_from_lengths,
    to_binary_array,
    run_offsets,
    text_slices,
)
from clickrank.llm.bm25 import (
    REPEATS_TYPE,
    TERM_TYPE,
    CorpusStats,
    unpack_binary_column,
)
from clickrank.llm.word_encoder import ID_TYPE, WordEncoder, split_words

_ENCODED_SCHEMA = (
    "doc_id bigint, doc_tokens bigint, n_terms bigint, n_postings bigint, "
    "id_bytes bigint, ids binary, terms binary, repeats binary"
)
_SLICE_BYTES = 8 << 20
# A task pre-aggregates document frequencies over about this many postings before emitting them.
_POSTINGS_PER_BATCH = 1 << 22


@dataclass
class _TokenizerSpec:
    """A serialized tokenizer `definition`, from which each worker builds the tokenizer once."""

    definition: bytes
    end_id: int

    @cached_property
    def tools(self) -> tuple[WordEncoder, np.ndarray]:
        """The encoder, and the end token id in the smallest dtype that fits all token ids."""
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_type = np.min_scalar_type(max(self.end_id, *tokenizer.get_vocab().values()))
        return WordEncoder(tokenizer), np.array([self.end_id], id_type)


@dataclass(frozen=True)
class EncodedCorpus:
    """Tokenized documents and their corpus statistics.

    Attributes:
        docs: `doc_id`, the token `ids` (`doc_tokens` values of `id_bytes` bytes each), the `n_postings` distinct
            `terms` and their term frequencies (`repeats`), all three stored as binary, and the total term count
            `n_terms`.
        holders: the document frequency of each `term` that can contribute to a score. A term in only one document
            matches no other document, and a term in at least half of the documents has zero weight.
    """

    docs: DataFrame
    statistics: CorpusStats
    holders: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, tokenizer_path: str, end_id: int) -> "EncodedCorpus":
        """Encode `(doc_id, text)` rows, appending `end_id` to each document."""
        # Workers reuse a broadcast across tasks, which also preserves the encoder's word cache.
        tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
            _TokenizerSpec(Path(tokenizer_path).read_bytes(), end_id)
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                    yield _encode_batch(
                        batch[row_slice], *tokenizer_broadcast.value.tools
                    )
            pa.default_memory_pool().release_unused()

        metric_exprs = {
            "size": "count(*)",
            "mean_length": "try_divide(sum(n_terms), count(*))",
        }
        docs, metrics = materialize_with_metrics(
            texts.mapInArrow(encode, _ENCODED_SCHEMA), "zstd", **metric_exprs
        )
        partial_counts = docs.select("terms").mapInArrow(
            _count_doc_frequencies, "term int, holders bigint"
        )
        doc_freqs = partial_counts.groupBy("term").agg(
            F.sum("holders").alias("holders")
        )
        scoring_terms = materialize(
            doc_freqs.filter(f"holders > 1 AND 2 * holders < {metrics['size']}L")
        )
        return cls(docs, CorpusStats(**metrics), scoring_terms)

    def queries(self, seeds: DataFrame) -> DataFrame:
        """Build a `query` of terms and their document frequencies for each row of `seeds`, a subset of `docs`.

        Documents with no scoring terms are omitted.
        """
        query_terms = seeds.select("doc_id", "terms").mapInArrow(
            _explode_terms, "doc_id bigint, term int"
        )
        with_doc_freqs = lookup_join(query_terms, self.holders, "term")
        return with_doc_freqs.groupBy("doc_id").agg(
            expr("collect_list(struct(term, holders)) AS query")
        )


def _encode_batch(
    batch: pa.RecordBatch, encoder: WordEncoder, end_token: np.ndarray
) -> pa.RecordBatch:
    words, word_offsets = split_words(batch["text"])
    ids, id_offsets = unpack_binary_column(
        encoder.encode(batch["text"], words, word_offsets), ID_TYPE
    )
    ids = np.insert(ids.astype(end_token.dtype), id_offsets[1:], end_token)
    id_offsets = id_offsets + np.arange(len(id_offsets))

    # Normalize words into terms by lowercasing and trimming surrounding punctuation.
    terms = pc.ascii_trim(pc.utf8_lower(words.dictionary), string.punctuation).cast(
        pa.binary()
    )
    hashes = np.fromiter(
        map(xxh32_intdigest, terms.to_numpy(zero_copy_only=False)),
        np.uint32,
        len(terms),
    )
    is_term = (pc.binary_length(terms).to_numpy() > 0)[words.indices.to_numpy()]
    doc_prefixes = np.arange(len(batch) + 1) << 32
    occurrences = (
        np.repeat(doc_prefixes[:-1], np.diff(word_offsets))
        | hashes[words.indices.to_numpy()]
    )[is_term]
    occurrences.sort()
    runs = run_offsets(occurrences)
    occurrence_offsets = occurrences.searchsorted(doc_prefixes)
    term_freqs = np.diff(runs).clip(max=np.iinfo(REPEATS_TYPE).max)
    posting_offsets = runs.searchsorted(occurrence_offsets)
    columns = {
        "doc_id": batch["doc_id"],
        "doc_tokens": np.diff(id_offsets),
        "n_terms": np.diff(occurrence_offsets),
        "n_postings": np.diff(posting_offsets),
        "id_bytes": np.full(len(batch), end_token.itemsize),
        "ids": to_binary_array(ids, id_offsets).cast(pa.binary()),
        "terms": to_binary_array(
            occurrences[runs[:-1]].astype(TERM_TYPE), posting_offsets
        ).cast(pa.binary()),
        "repeats": to_binary_array(
            term_freqs.astype(REPEATS_TYPE), posting_offsets
        ).cast(pa.binary()),
    }
    return pa.record_batch(columns)


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_terms(term_arrays: list[np.ndarray]) -> pa.RecordBatch:
        terms, doc_freqs = np.unique(np.concatenate(term_arrays), return_counts=True)
        return pa.record_batch({"term": terms, "holders": doc_freqs})

    buffer = []
    for batch in batches:
        buffer.append(unpack_binary_column(batch["terms"], TERM_TYPE)[0])
        if sum(map(len, buffer)) >= _POSTINGS_PER_BATCH:
            yield count_terms(buffer)
            buffer = []
    if buffer:
        yield count_terms(buffer)


def _explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, offsets = unpack_binary_column(batch["terms"], TERM_TYPE)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets)),
                "term": terms,
            }
        )
