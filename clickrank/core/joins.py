"""Skew-tolerant joins and a union helper."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from clickrank.core.scratch import materialize
from clickrank.defaults import MAX_BROADCAST_BYTES
from clickrank.session import get_parallelism

_STREAM_SALTS = 16
# Target row counts for `wide_lookup_join`: per task, and per salt bucket of a single key.
_WIDENED_PER_TASK = 2**15
_WIDENED_PER_PART = 2**10


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join `fact_df` to `lookup_df`, spreading hot keys across many tasks.

    Spark broadcasts `lookup_df` if its measured size is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both join sides come directly from a shuffle and nothing downstream relies
    on the output partitioning. Joining a log to its own aggregate, or twice on the same key, silently disables
    this optimization. Adding a predicate on the key's hash as an extra join key forces dedicated shuffles, so
    skew handling always applies. The extra column is almost always false, so its compressed size is negligible.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if (
            fact_df.schema[key].dataType.simpleString()
            != lookup_df.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"The join key {key} must have the same type on both sides."
            )
    extra_key = f"hash({', '.join(keys)}) = 0 AS _route"
    return (
        fact_df.selectExpr("*", extra_key)
        .join(lookup_df.selectExpr("*", extra_key), [*keys, "_route"], how)
        .drop("_route")
    )


def wide_lookup_join(fact_df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Join a narrow, materialized `fact_df` to a `lookup_df` with wide rows, salting hot keys.

    Spark coalesces and splits join partitions by input size, which here is a small fraction of the output size.
    Unlike `lookup_join`, this therefore derives the partition count from the number of fact rows.
    """
    hot_keys_df = materialize(
        fact_df.groupBy(on)
        .count()
        .filter(f"count > {_WIDENED_PER_PART}")
        .toDF(on, "_crowd")
    )
    num_salts_expr = f"ceil(ifnull(_crowd, 1) / {_WIDENED_PER_PART})"
    num_partitions = max(
        get_parallelism(fact_df.sparkSession), fact_df.count() // _WIDENED_PER_TASK
    )

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = lookup_join(df, hot_keys_df, on, "left").selectExpr(
            *df.columns, f"{salt_expr} AS _part"
        )
        return salted_df.repartition(num_partitions, on, "_part")

    salted_fact_df = salt_and_repartition(
        fact_df, f"pmod(xxhash64({', '.join(fact_df.columns)}), {num_salts_expr})"
    )
    return salted_fact_df.join(
        salt_and_repartition(
            lookup_df, f"explode(sequence(0L, {num_salts_expr} - 1))"
        ).hint("merge"),
        [on, "_part"],
    ).drop("_part")


def stream_lookup_join(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    row_bytes_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join a stream to a lookup table, handling skew explicitly because AQE cannot split hot keys in a stream.

    `lookup_df` is broadcast if the sum of the SQL expression `row_bytes_expr` is within the broadcast limit.
    Otherwise stream rows are salted by a hash of their content, and the lookup table is replicated for each salt.
    """
    if (
        lookup_df.selectExpr(f"sum({row_bytes_expr})").first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        return stream_df.join(lookup_df.hint("broadcast"), on, how)
    salted_df = stream_df.selectExpr("*", f"pmod(hash(*), {_STREAM_SALTS}) AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {_STREAM_SALTS - 1})) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [on, "_salt"], how).drop("_salt")


def add_membership_flag(
    fact_df: DataFrame, members_df: DataFrame, on: str | Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` indicating whether each row's join key exists in `members_df`."""
    keys = [on] if isinstance(on, str) else list(on)
    flags_df = members_df.selectExpr(*keys).distinct().selectExpr("*", "true AS _found")
    return lookup_join(fact_df, flags_df, keys, "left").selectExpr(
        "* EXCEPT (_found)", f"_found IS NOT NULL AS {name}"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
