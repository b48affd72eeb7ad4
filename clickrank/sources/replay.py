"""Replay stored tables, unchanged, into jobs that expect files or batches, as in a backfill."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

DEFAULT_BATCH_COUNT = 3


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split `df` into at most `num_batches` batches of similar size, by ascending ranges of the non-null `order_col`."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        sorted(
            set(df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or [])
        )
        if quantiles
        else []
    )
    batches, remaining_df = [], df
    for boundary in boundaries:
        batches.append(remaining_df.filter(col(order_col) <= boundary))
        remaining_df = df.filter(col(order_col) > boundary)
    return [*batches, remaining_df]


def write_batches(
    df: DataFrame,
    order_col: str,
    inbox: str,
    write_fn: Callable[[DataFrame, str], object],
) -> int:
    """Write `df` as sequential batches under `inbox` and return the maximum number of files per batch."""
    files_per_batch = max(df.rdd.getNumPartitions(), 2)
    for batch_id, batch_df in enumerate(split_into_batches(df, order_col)):
        write_fn(
            batch_df.repartition(files_per_batch, order_col),
            f"{inbox}/delivery-{batch_id:05d}",
        )
    return files_per_batch
