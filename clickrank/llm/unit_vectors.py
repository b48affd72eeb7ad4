"""Binary-encoded unit vectors: a float32 `sketch` finds candidate links and a float64 `unit` verifies them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from clickrank.core.arrays import to_arrow_array
from clickrank.llm.batches import to_binary_array, list_offsets, to_byte_buffer

# Upper bound on the cosine similarity error from rounding to float32, which moves a unit vector by at most 2^-24.
SKETCH_ERROR = 1e-7


def unit_bytes(vectors: pa.Array, dtype: type = np.float64) -> pa.Array:
    """L2-normalize each vector and encode it as bytes. Null, empty, zero and non-finite vectors become null."""
    values = (
        vectors.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )
    offsets = list_offsets(vectors)
    row_indices = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    max_abs = np.zeros(len(vectors))
    with np.errstate(all="ignore"):
        np.maximum.at(max_abs, row_indices, np.abs(values))
        scaled = values / max_abs[row_indices]
        normalized = (
            scaled / np.sqrt(np.bincount(row_indices, scaled * scaled))[row_indices]
            + 0.0
        ).astype(dtype)
    return pc.if_else(
        np.isfinite(max_abs) & (max_abs > 0),
        to_binary_array(normalized, offsets).cast(pa.binary()),
        None,
    )


def normalize_embedding(embedding: Column, dtype: type = np.float64) -> Column:
    """L2-normalize and binary-encode an embedding column with `unit_bytes`."""

    def normalize_batch(vectors: pa.Array) -> pa.Array:
        return unit_bytes(vectors, dtype)

    return arrow_udf(normalize_batch, "binary")(embedding)


def join_unit_vectors(df: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Join the raw `embedding` from `embeddings` on `node`, then replace it with its normalized `unit` vector."""
    joined = df.join(embeddings.select("node", "embedding"), "node")
    return joined.withColumn("unit", normalize_embedding(col("embedding"))).drop(
        "embedding"
    )


def unit_matrix(column: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Decode a column of equal-length `unit_bytes` values into a matrix."""
    return np.require(
        to_byte_buffer(to_arrow_array(column))[0].view(dtype), requirements="A"
    ).reshape(len(column), -1)


def sketch_matrix(column: pa.ChunkedArray, dtype: type = np.float32) -> np.ndarray:
    """Decode a column of equal-length sketches into a matrix of the given `dtype`."""
    return unit_matrix(column, np.float32).astype(dtype, copy=False)
