"""Article vectors and user profiles, where a profile is the mean vector of the articles a user has read."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from clickrank.core.joins import lookup_join
from clickrank.defaults import VECTOR_SIZE
from clickrank.functions.times import read_day
from clickrank.functions.vectors import is_valid_vector


@dataclass(frozen=True)
class Catalogue:
    """Articles as `news_id, pub_time, vec`, where `vec` is either null or an array of `size` finite numbers."""

    articles: DataFrame
    size: int

    @classmethod
    def from_store(cls, vectors: DataFrame, size: int = VECTOR_SIZE) -> "Catalogue":
        """Build a catalogue from stored vectors, setting those with the wrong length or invalid elements to null."""
        valid_vec = when(is_valid_vector("vec", size), col("vec"))
        return cls(vectors.select("news_id", "pub_time", valid_vec.alias("vec")), size)

    @property
    def vectors(self) -> DataFrame:
        """The `news_id, vec` rows of articles with a non-null vector."""
        return self.articles.select("news_id", "vec").filter("vec IS NOT NULL")

    @property
    def sum_columns(self) -> list[str]:
        """Column names of a profile's additive aggregates: the vector count, then one sum per dimension."""
        return ["read_count", *(f"sum_{dim}" for dim in range(self.size))]

    def sums(self) -> list[Column]:
        """Return the aggregate expressions over `vec` that produce `sum_columns`."""
        aggregates = ["count(vec)", *(f"sum(vec[{dim}])" for dim in range(self.size))]
        return [
            expr(f"{aggregate} AS {name}")
            for aggregate, name in zip(aggregates, self.sum_columns)
        ]

    def mean(self, prefix: str = "") -> Column:
        """Compute the mean vector `profile` from `sum_columns` prefixed with `prefix`; null if there are no vectors."""
        count, *totals = (prefix + name for name in self.sum_columns)
        means = ", ".join(f"try_divide({total}, {count})" for total in totals)
        return expr(f"if({count} > 0, array({means}), NULL) AS profile")


def _sum_vectors(
    reads: DataFrame, catalogue: Catalogue, keys: Sequence[Column | str]
) -> DataFrame:
    return (
        lookup_join(reads, catalogue.vectors, "news_id", "left")
        .groupBy(*keys)
        .agg(*catalogue.sums())
    )


def build_mean_profiles(reads: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return `user_id, read_count, profile`, using only reads of articles that have a vector."""
    sums = _sum_vectors(reads, catalogue, ["user_id"]).filter("read_count > 0")
    return sums.select("user_id", "read_count", catalogue.mean())


def build_nightly_profiles(reads: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return `user_id, read_day, profile` as of the start of each day on which the user was active."""
    # There is only one row per user and day here, so partitions are small enough for a plain window function.
    window_spec = "PARTITION BY user_id ORDER BY read_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_sums = _sum_vectors(reads, catalogue, ["user_id", read_day()]).selectExpr(
        "user_id",
        "read_day",
        *(
            f"sum({name}) OVER ({window_spec}) AS {name}"
            for name in catalogue.sum_columns
        ),
    )
    return running_sums.filter("read_count > 0").select(
        "user_id", "read_day", catalogue.mean()
    )
