"""Near-duplicate document detection using SimHash fingerprints and Golay-code blocking keys."""

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, struct

from clickrank.core.arrays import expand_ranges
from clickrank.core.joins import lookup_join
from clickrank.core.scratch import materialize
from clickrank.llm.batches import WordBatch, list_offsets, text_udf
from clickrank.llm.corpus import select_doc_texts, exclude_documents
from clickrank.llm.golay import MAX_DISTANCE, fuzzy_keys
from clickrank.llm.linking import (
    connected_components,
    assign_comparison_cells,
    union_components,
)
from clickrank.session import get_parallelism

_HASH_SEED = 42
# Approximate number of fingerprints sampled to estimate the size of a key that exactly fills one cell.
_SAMPLES_PER_CELL = 64
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, as a bigint.

    A to Z are lowercased. A bit is set if it is set in the XXH64 of more than half of the word shingles, including
    duplicates. A text shorter than a shingle counts as one shingle. Null text or text without words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(pc.ascii_lower(texts))
        widths = np.clip(np.diff(words.bounds), 1, shingle_words)
        doc_indices, starts = expand_ranges(
            words.bounds[:-1], words.bounds[1:] - widths + 1
        )
        shingles = words.phrases(starts, widths[doc_indices])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            "<u8",
            len(starts),
        )
        # Counting byte values first is eight times less work than counting bits.
        bin_offsets = doc_indices * 256
        bit_counts = [
            np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = (
            2 * np.hstack(bit_counts)
            > np.bincount(doc_indices, minlength=len(texts))[:, None]
        )
        return pa.array(np.packbits(majority, bitorder="little").view("<i8"))

    return text_udf(fingerprint_batch, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 2048,
) -> DataFrame:
    """Group documents connected by fingerprints within Hamming distance `max_distance`. No match is missed.

    Fingerprints are deduplicated first, then joined on their fuzzy keys and compared in cells of at most roughly
    `cell_size`. Each task emits only a spanning forest of its matches, never all pairs.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Texts are never truncated.
    Rows with a null id are dropped and rows that share an id count once (`deduplicate_by_id`). Other columns are
    ignored, and empty input produces empty output.

    Returns:
        Per document: `doc_id`, `fingerprint`, and `component_id`, the smallest id in its group.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"Shingles need a word, and the keys only cover distances of 0 to {MAX_DISTANCE} bits."
        )
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(select_doc_texts(docs).select("doc_id", fingerprint_col))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(fingerprint_links(nodes, max_distance, cell_size))
    groups = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "ifnull(component_id, node) AS component_id"
    )
    return lookup_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`, with all its columns."""
    return exclude_documents(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )


def fingerprint_links(nodes: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Return edges `(node, other)` that span exactly the near-duplicate components of the `(fingerprint, node)` rows.

    All keys of all fingerprints are shuffled once, directly to their cells. The number of cells for a hot key is
    based on its estimated size. The estimate does not affect results: any two of its fingerprints share some cell.
    """

    def append_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = fuzzy_keys(batch["fingerprint"].to_numpy())
            yield batch.take(row_indices).append_column("key", pa.array(keys))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_links(batch["members"], max_distance) for batch in batches)

    def explode_keys(df: DataFrame) -> DataFrame:
        repartitioned = df.select("fingerprint", "node").repartition(
            get_parallelism(nodes.sparkSession), "fingerprint"
        )
        return repartitioned.mapInArrow(
            append_keys, "fingerprint bigint, node bigint, key bigint"
        )

    sample_step = max(cell_size // _SAMPLES_PER_CELL, 1)
    sampled = explode_keys(
        nodes.filter(f"pmod(xxhash64(fingerprint), {sample_step:d}) = 0")
    ).groupBy("key")
    hot_keys = materialize(
        sampled.agg((F.count("*") * sample_step).alias("size")).filter(
            col("size") > cell_size
        )
    )
    cell = explode(
        assign_comparison_cells(col("fingerprint"), expr("ifnull(size, 0)"), cell_size)
    )
    assigned = lookup_join(explode_keys(nodes), hot_keys, "key", "left").select(
        "fingerprint", "node", "key", cell.alias("cell")
    )
    candidates = assigned.selectExpr(
        "*", "count(*) OVER (PARTITION BY key, cell) > 1 AS is_shared"
    ).filter("is_shared")
    cells = candidates.groupBy("key", "cell")
    members = cells.agg(
        collect_list(struct("fingerprint", "node")).alias("members")
    ).select("members")
    return members.mapInArrow(verify_candidates, "node bigint, other bigint")


def _spanning_links(cells: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each cell, and link every matched node to the smallest node in its component."""
    members = cells.flatten()
    offsets = list_offsets(cells)
    hashes = members.field("fingerprint").to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(
        members.field("node").to_numpy(), return_inverse=True
    )
    roots = np.arange(len(nodes))
    positions = np.arange(len(members))
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - positions
    for gap in count(1):
        positions = positions[remaining[positions] > gap]
        if not len(positions):
            break
        matched = positions[
            np.bitwise_count(hashes[positions] ^ hashes[positions + gap])
            <= max_distance
        ]
        union_components(roots, node_indices[matched], node_indices[matched + gap])
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )
