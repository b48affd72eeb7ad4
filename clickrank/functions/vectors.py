"""Short dense vectors, held in `array<double>` columns that are given by name.

Sizes are known when a query is planned, so the expressions are written out element by element. Unlike
lambdas over arrays, they stay inside whole-stage code generation.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _l2_norm_sql(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"


def is_valid_vector(vector: str, size: int) -> Column:
    """Check whether the vector contains exactly `size` finite values. Never returns null."""
    # `array_contains` is false only when the array contains neither the value nor a null.
    return F.expr(
        f"array_contains({vector}, double('nan')) IS FALSE AND size({vector}) = {size} "
        f"AND array_min({vector}) > double('-inf') AND array_max({vector}) < double('inf')"
    )


def has_nonzero_norm(vector: str) -> Column:
    """Check whether the vector is nonzero. Cosine similarity is undefined for zero vectors."""
    return F.expr(f"array_max({vector}) > 0 OR array_min({vector}) < 0")


def fill_missing_with_uniform(vector: str, size: int) -> Column:
    """Replace a null vector with the uniform distribution."""
    return F.expr(f"coalesce({vector}, array_repeat(1 / {size}, {size})) AS {vector}")


def distance(left: str, right: str, size: int) -> Column:
    """Compute the Euclidean distance, treating a null vector as the uniform distribution."""
    diffs = (
        f"ifnull({left}[{i}], 1 / {size}) - ifnull({right}[{i}], 1 / {size})"
        for i in range(size)
    )
    return F.expr(_l2_norm_sql(diffs))


def _normalized_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"ifnull(try_divide({name}, {_l2_norm_sql(columns)}), 0)" for name in columns
    ]


def unit_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into an L2-normalized array. Zero vectors are left unchanged."""
    return F.expr(f"array({', '.join(_normalized_exprs(columns))})")


def normalized_column_exprs(columns: Sequence[str]) -> list[str]:
    """Return a SQL expression for each element of `unit_vector`, aliased to its source column name."""
    return [
        f"{expr} AS {name}" for expr, name in zip(_normalized_exprs(columns), columns)
    ]
