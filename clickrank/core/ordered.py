"""Skew-tolerant running totals, previous values, row numbers and as-of joins.

A regular window sends all rows of a key to one task. Here the rows are first range-partitioned by
(key, order) into slices of roughly equal size, so a hot key spans many slices. Windows run within each
slice, and one row of carry-over values is propagated for each key that crosses a slice boundary.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set

from clickrank.core.scratch import materialize, materialize_with_metrics
from clickrank.defaults import SEED
from clickrank.session import get_parallelism

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PRECEDING_RANGE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Sampling fraction for detecting large groups, and the approximate minimum size of the ranges they are split into.
_SAMPLE_FRACTION = 1 / 4096
_ROWS_PER_RANGE = 2**18


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Args:
        keys: grouping columns; if empty, all rows form a single group.
        order: columns that sort the rows within a group. There must be no ties.
        totals: maps output columns to SQL expressions to sum over the preceding rows, defaulting to 0.
        latest: maps output columns to SQL expressions whose last non-null value in the preceding rows is used.
    """
    totals = totals or {}
    input_exprs = {**totals, **(latest or {})}
    group_expr = f"struct({', '.join(keys)})" if keys else "_slice >= 0"

    def build_window_expr(name: str, expr: str, window: str) -> str:
        agg_expr = (
            f"sum({expr})" if name in totals else f"last_value({expr}) IGNORE NULLS"
        )
        return f"{agg_expr} OVER ({window} {_PRECEDING_ROWS_FRAME})"

    def build_merge_expr(name: str, earlier: str, later: str) -> str:
        return (
            f"ifnull({earlier}, 0) + ifnull({later}, 0)"
            if name in totals
            else f"coalesce({later}, {earlier})"
        )

    slice_window = (
        f"PARTITION BY {', '.join(['_slice', *keys])} ORDER BY {', '.join(order)}"
    )
    partitioned_df = df.repartitionByRange(*keys, *order).selectExpr(
        "*", "spark_partition_id() AS _slice"
    )
    # Range boundaries are sampled and can change on recomputation, so materialize before reading twice.
    partial_df = materialize(
        partitioned_df.selectExpr(
            "*",
            f"lead(false, 1, true) OVER ({slice_window}) AS _ends_slice",
            *(
                f"{build_window_expr(name, expr, slice_window)} AS {name}"
                for name, expr in input_exprs.items()
            ),
        )
    )

    cross_slice_window = "PARTITION BY _group ORDER BY _slice"
    slice_aggs_df = partial_df.filter("_ends_slice").selectExpr(
        "_slice",
        f"{group_expr} AS _group",
        *(
            f"{build_merge_expr(name, name, expr)} AS {name}"
            for name, expr in input_exprs.items()
        ),
    )
    # Only a slice's first and last groups can cross a boundary; they are selected map-side, before the shuffle.
    first_expr, last_expr = (
        f"{func}(struct(_group, {', '.join(input_exprs)}), _group)"
        for func in ("min_by", "max_by")
    )
    boundary_groups_df = slice_aggs_df.groupBy("_slice").agg(
        F.expr(f"array_distinct(array({first_expr}, {last_expr})) AS _outermost")
    )
    carry_df = boundary_groups_df.selectExpr("_slice", "inline(_outermost)").selectExpr(
        "_slice",
        "_group",
        f"row_number() OVER ({cross_slice_window}) > 1 AS _crosses_cut",
        *(
            f"{build_window_expr(name, name, cross_slice_window)} AS _carried_{name}"
            for name in input_exprs
        ),
    )
    # At most one group crosses each boundary, so the broadcast has fewer rows than there are shuffle partitions.
    joined_df = partial_df.join(
        broadcast(carry_df.filter("_crosses_cut")), "_slice", "left"
    )
    carry_exprs = {
        name: f"if({group_expr} = _group, _carried_{name}, NULL)"
        for name in input_exprs
    }
    return joined_df.selectExpr(
        *df.columns,
        *(
            f"{build_merge_expr(name, carry_exprs[name], name)} AS {name}"
            for name in input_exprs
        ),
    )


def add_prior_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    totals: Mapping[str, str],
    maximums: Mapping[str, str] | None = None,
    key_times_df: DataFrame | None = None,
) -> DataFrame:
    """Add per-group aggregates over strictly earlier times, in one shuffle and without materializing the input.

    Only large groups are split into time ranges, and rows with the same time stay together. The `stretch` column
    holds the range index and is null for unsplit groups. The rows of large groups are read twice.

    Args:
        time_col: the name of an integer time column.
        totals: maps output columns to SQL expressions to sum over the earlier rows, defaulting to 0.
        maximums: maps output columns to SQL expressions whose maximum over the earlier rows is used.
        key_times_df: the keys and times of `df`, if they are available from a source that is cheaper to scan.
    """
    agg_specs = {
        name: (func, expr)
        for func, exprs in (("sum", totals), ("max", maximums or {}))
        for name, expr in exprs.items()
    }
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    sample_df = (
        (df if key_times_df is None else key_times_df)
        .select(*keys, time_col)
        .sample(_SAMPLE_FRACTION, SEED)
    )
    sample_df, sample_metrics = materialize_with_metrics(sample_df, rows="count(*)")
    # There are no more boundaries than tasks, which limits the size of both broadcasts.
    samples_per_range = math.ceil(
        max(
            _ROWS_PER_RANGE * _SAMPLE_FRACTION,
            sample_metrics["rows"] / get_parallelism(df.sparkSession),
        )
    )
    flagged_df = sample_df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY {time_col}) % {samples_per_range} = 0 AS _is_cut",
    )
    boundaries_df = materialize(
        flagged_df.filter("_is_cut")
        .groupBy(*keys)
        .agg(collect_set(time_col).alias("_cuts"))
    )
    range_index_expr = f"array_size(filter(_cuts, cut -> cut <= {time_col})) AS stretch"
    large_groups_df, bucketed_df = (
        df.join(broadcast(boundaries_df), list(keys), how).selectExpr(
            "*", range_index_expr
        )
        for how in ("inner", "left")
    )

    range_aggs = (
        F.expr(f"{func}({expr}) AS {name}") for name, (func, expr) in agg_specs.items()
    )
    cross_range_window = f"{partition_clause} ORDER BY stretch {_PRECEDING_ROWS_FRAME}"
    carry_df = (
        large_groups_df.groupBy(*keys, "stretch")
        .agg(*range_aggs)
        .selectExpr(
            *keys,
            "stretch",
            *(
                f"{func}({name}) OVER ({cross_range_window}) AS _carried_{name}"
                for name, (func, _) in agg_specs.items()
            ),
        )
    )
    range_window = (
        f"{partition_clause}, stretch ORDER BY {time_col} {_PRECEDING_RANGE_FRAME}"
    )
    # Guard against null times: they sort first, and the range frame would include them in each other's aggregates.
    window_exprs = (
        f"nvl2({time_col}, {func}({expr}) OVER ({range_window}), NULL) AS {name}"
        for name, (func, expr) in agg_specs.items()
    )
    return (
        bucketed_df.selectExpr("*", *window_exprs)
        .join(broadcast(carry_df), [*keys, "stretch"], "left")
        .selectExpr(
            *df.columns,
            "stretch",
            *(
                f"ifnull(_carried_{name}, 0) + ifnull({name}, 0) AS {name}"
                for name in totals
            ),
            *(
                f"greatest(_carried_{name}, {name}) AS {name}"
                for name in maximums or {}
            ),
        )
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column `output_col`."""
    return add_running_aggregates(df, keys, order, totals={output_col: "1"}).selectExpr(
        *df.columns, f"{output_col} + 1 AS {output_col}"
    )


def asof_join(
    left_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **latest: str,
) -> DataFrame:
    """As-of join each row of `left_df` to the latest values from strictly earlier events with the same key.

    `latest` maps output columns to event columns. Each side must have at most one row per key and time, so
    aggregate first.
    """
    event_aliases = {name: f"_event_{name}" for name in latest}
    event_exprs = (
        f"{column} AS {event_aliases[name]}" for name, column in latest.items()
    )
    timeline_df = left_df.selectExpr("*", "false AS _is_event").unionByName(
        events_df.selectExpr(*keys, time_col, "true AS _is_event", *event_exprs),
        allowMissingColumns=True,
    )
    forward_filled_df = add_running_aggregates(
        timeline_df, keys, [time_col, "_is_event"], latest=event_aliases
    )
    return forward_filled_df.filter("NOT _is_event").selectExpr(
        *left_df.columns, *latest
    )
