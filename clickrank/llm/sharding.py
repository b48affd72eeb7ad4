"""Weighted rendezvous hashing: each record is scored against every shard and assigned to the lowest-scoring one.

A score depends only on the record's key and on the shard's id and weight. Adding a shard therefore moves records
only into it, and removing one moves only its own records. Implemented entirely with Spark expressions.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    expr,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from clickrank.core.ordered import add_running_aggregates
from clickrank.core.scratch import materialize

Weights = Mapping[int, float]

_RANDOM_BITS = 52


def equal_weights(n_shards: int) -> Weights:
    """Return equal weights for shards 0 to `n_shards - 1`."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: Weights) -> Column:
    """Return the shard id for `key`. Each shard receives keys in proportion to its weight.

    Keys are hashed as strings, so 7 and "7" go to the same shard. All null keys go to one shard. A shard of weight
    zero receives no keys, and ties go to the lower shard id.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    candidates_sql = ", ".join(
        f"named_struct('shard', {shard:d}, 'weight', {float(weight)}D)"
        for shard, weight in weights.items()
        if weight
    )

    def score_shard(candidate: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(key.cast("string"), candidate["shard"]), 64 - _RANDOM_BITS
        )
        # Scores are exponential with rate `weight`, so a shard's chance of the minimum is proportional to its weight.
        score = -log((hash_bits + 0.5) / 2.0**_RANDOM_BITS) / candidate["weight"]
        return struct(score.alias("wait"), candidate["shard"].alias("shard"))

    return array_min(transform(expr(f"array({candidates_sql})"), score_shard))["shard"]


def assign_shards(df: DataFrame, weights: Weights, key: str = "doc_id") -> DataFrame:
    """Add or replace the `shard` column without a shuffle. Duplicate rows are preserved."""
    return df.withColumn("shard", shard_for_key(col(key), weights))


def shard_manifest(docs: DataFrame, weights: Weights) -> DataFrame:
    """Build a manifest of each document's shard and slot, with the size and checksum to validate a written shard.

    Every row gets its own slot, ordered by id, size and checksum, with null ids first. Null text is treated as empty,
    texts are never truncated, other columns are ignored, and empty input produces empty output. Texts are not
    shuffled, and slots are numbered in slices, so no task holds a whole shard.

    Returns:
        Per row: `doc_id`, `size` (the text's UTF-8 bytes plus eight for the id), `text_crc32`, `shard`, and `slot`,
        the zero-based position within the shard.
    """
    records = docs.selectExpr(
        "doc_id",
        "octet_length(ifnull(text, '')) + 8L AS size",
        "crc32(ifnull(text, '')) AS text_crc32",
    )
    sharded = assign_shards(
        records.groupBy(*records.columns).agg(count("*").alias("copies")), weights
    )
    offsets = add_running_aggregates(
        materialize(sharded),
        ["shard"],
        records.columns,
        totals={"first_slot": "copies"},
    )
    return offsets.selectExpr(
        *records.columns,
        "shard",
        "explode(sequence(first_slot, first_slot + copies - 1)) AS slot",
    )


def moves(
    df: DataFrame, before: Weights, after: Weights, key: str = "doc_id"
) -> DataFrame:
    """Return the keys that are reassigned when the weights change, with `from_shard` and `to_shard`."""
    assignments = df.select(
        key,
        shard_for_key(col(key), before).alias("from_shard"),
        shard_for_key(col(key), after).alias("to_shard"),
    )
    return assignments.filter("from_shard != to_shard")


def write_shards(
    df: DataFrame, path: str, weights: Weights, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by shard to `path`, which must not exist. Large shards are split across tasks."""
    assign_shards(df, weights, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
