"""Split rows into accepted and rejected sets, so that invalid rows never fail a job or get silently dropped."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from clickrank.core.scratch import materialize


@dataclass(frozen=True)
class Screened:
    """A DataFrame and its row-level validation rules.

    `faults` maps rejection reasons to SQL predicates that match invalid rows and must never evaluate to null.
    The first matching rule determines the reason.
    """

    rows: DataFrame
    faults: Mapping[str, str]

    @property
    def judged(self) -> DataFrame:
        """All rows, with a `reason` column naming the first failed rule, or null for valid rows."""
        when_clauses = " ".join(
            f"WHEN {predicate} THEN '{reason}'"
            for reason, predicate in self.faults.items()
        )
        return self.rows.selectExpr("*", f"CASE {when_clauses} END AS reason")

    @property
    def accepted(self) -> DataFrame:
        """The rows that pass validation."""
        return self.rows.filter(f"NOT ({self._any_fault})")

    @property
    def rejected(self) -> DataFrame:
        """The rows that fail validation, with their rejection `reason`."""
        return self.judged.filter(self._any_fault)

    def materialized(self) -> "Screened":
        """Return a copy with materialized rows, so that `accepted` and `rejected` do not recompute the input."""
        return replace(self, rows=materialize(self.rows))

    @property
    def _any_fault(self) -> str:
        return " OR ".join(f"({predicate})" for predicate in self.faults.values())
