"""Character-level hidden Markov model (HMM) for segmenting and tagging out-of-vocabulary text.

A character's state combines its word's tag with its position in the word. Training counts each lexicon word once,
because unknown words resemble rare words more than common ones. Costs are negative log probabilities stored as
integer millionths so that ties are exact. A null cost means zero probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from clickrank.core import storage
from clickrank.core.joins import lookup_join
from clickrank.core.scratch import materialize
from clickrank.sources import tables

COST_UNITS = 1_000_000
PLACES = ("first", "inner", "last", "alone")
# Capped because the states of all tags are serialized with every task. A typical tag set has a few dozen tags.
MAX_TAGS = 1 << 14

_STATE_COLUMNS = ["tag", "place"]


class StateCosts(NamedTuple):
    """The model's sorted `tags` and its cost matrices, each of shape (positions, tags)."""

    tags: list[str]
    opening: np.ndarray
    to_inner: np.ndarray
    to_last: np.ndarray
    unseen: np.ndarray

    def cheapest_words(
        self, emissions: list[list[dict]]
    ) -> Iterator[tuple[int, int, str]]:
        """Yield the minimum-cost (Viterbi) segmentation as (start, stop, tag), or nothing if none exists.

        `emissions` lists, for each character, the `cost` of every `state` in which it was observed. Ties are
        broken by the longer word at the first difference, then by the lower tag.
        """
        num_chars = len(emissions)
        # Best path from each position: (cost, negated stop index of its first word, that word's tag).
        best = [(0, 0, "")] * (num_chars + 1)
        inner_costs = last_costs = np.full(len(self.tags), np.inf)
        inner_stops = np.zeros(len(self.tags), int)
        for i in reversed(range(num_chars)):
            emission_costs = self.unseen.copy()
            emission_costs.put(
                [entry["state"] for entry in emissions[i]],
                [entry["cost"] for entry in emissions[i]],
            )
            first, inner, last, alone = emission_costs
            via_inner = self.to_inner[:2] + inner_costs
            via_last = self.to_last[:2] + last_costs
            suffix_costs = np.minimum(via_inner, via_last)
            stops = np.where(via_inner <= via_last, inner_stops, i + 2)
            multi_char = zip(
                (self.opening[0] + first + suffix_costs[0]).tolist(),
                (-stops[0]).tolist(),
                self.tags,
            )
            single_char = zip(
                (self.opening[3] + alone + best[i + 1][0]).tolist(),
                repeat(-i - 1),
                self.tags,
            )
            best[i] = min(chain(multi_char, single_char), default=(np.inf, 0, ""))
            inner_costs = inner + suffix_costs[1]
            inner_stops = stops[1]
            last_costs = last + best[i + 1][0]
        start = 0
        while start < num_chars and best[0][0] < np.inf:
            yield start, -best[start][1], best[start][2]
            start = -best[start][1]


@dataclass(frozen=True)
class CharacterModel:
    """A fitted character-level HMM.

    Attributes:
        states: the word-start cost (`opening`), transition costs (`to_inner`, `to_last`) and emission cost of an
            `unseen` character, per `tag` and `place`.
        emissions: the `cost` of each `character` in each state in which it was observed.
    """

    states: DataFrame
    emissions: DataFrame

    @classmethod
    def fit(cls, lexicon: DataFrame) -> "CharacterModel":
        """Fit the model from the lexicon's character counts, applying add-one smoothing to emissions only."""
        characters = lexicon.filter("word != ''").selectExpr(
            "tag",
            "char_length(word) - 1 AS final",
            "posexplode(split(word, '')) AS (at, character)",
        )
        place_expr = "CASE WHEN final = 0 THEN 'alone' WHEN at = 0 THEN 'first' WHEN at = final THEN 'last' ELSE 'inner' END"
        conditions = {
            "seen": "true",
            "before_inner": "at + 1 < final",
            "before_last": "at + 1 = final",
            "opens": "at = 0",
        }
        counts = characters.groupBy("tag", expr(f"{place_expr} AS place"), "character")
        counts = materialize(
            counts.agg(
                *(
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in conditions.items()
                )
            )
        )
        num_words, alphabet_size = counts.selectExpr(
            "ifnull(sum(opens), 1)", "count(DISTINCT character)"
        ).first()

        def build_cost_expr(probability: str, name: str) -> str:
            return f"bigint(round(-ln({probability}) * {COST_UNITS})) AS {name}"

        totals = counts.groupBy(*_STATE_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in conditions)
        )
        states = totals.selectExpr(
            *_STATE_COLUMNS,
            build_cost_expr(f"opens / {num_words}", "opening"),
            build_cost_expr("before_inner / seen", "to_inner"),
            build_cost_expr("before_last / seen", "to_last"),
            build_cost_expr(f"1 / (seen + {alphabet_size})", "unseen"),
        )
        emission_counts = lookup_join(
            counts,
            totals.selectExpr(*_STATE_COLUMNS, f"seen + {alphabet_size} AS smoothed"),
            _STATE_COLUMNS,
        )
        return cls(
            states,
            emission_counts.selectExpr(
                *_STATE_COLUMNS,
                "character",
                build_cost_expr("(seen + 1) / smoothed", "cost"),
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CharacterModel":
        """Read a model written by `save`."""
        if not storage.is_write_complete(spark, path):
            raise ValueError(f"{path} holds no finished character model.")
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )

    def save(self, path: str) -> "CharacterModel":
        """Write both tables, then mark the directory complete and return a model backed by the saved tables."""
        saved_tables = [
            tables.replace(getattr(self, field.name), f"{path}/{field.name}")
            for field in fields(self)
        ]
        storage.mark_finished(self.states.sparkSession, path)
        return CharacterModel(*saved_tables)

    def for_decoding(self) -> tuple[StateCosts, DataFrame]:
        """Return the state cost matrices and `emissions` per `character`. Raise ValueError above `MAX_TAGS` tags."""
        rows = self.states.take(len(PLACES) * MAX_TAGS + 1)
        tag_to_index = {
            tag: tag_idx
            for tag_idx, tag in enumerate(sorted({row.tag for row in rows}))
        }
        if len(tag_to_index) > MAX_TAGS:
            raise ValueError(f"A character model can have at most {MAX_TAGS} tags.")
        matrices = np.full(
            (len(StateCosts._fields) - 1, len(PLACES), len(tag_to_index)), np.inf
        )
        state_rows = []
        for row in rows:
            place_idx, tag_idx = PLACES.index(row.place), tag_to_index[row.tag]
            matrices[:, place_idx, tag_idx] = [
                np.inf if row[name] is None else row[name]
                for name in StateCosts._fields[1:]
            ]
            state_rows.append(
                {
                    "tag": row.tag,
                    "place": row.place,
                    "state": place_idx * len(tag_to_index) + tag_idx,
                }
            )
        state_ids = tables.from_rows(
            self.states.sparkSession, state_rows, "tag string, place string, state int"
        )
        by_character = self.emissions.join(
            broadcast(state_ids), _STATE_COLUMNS
        ).groupBy("character")
        emissions = by_character.agg(
            expr("collect_list(struct(state, cost)) AS emissions")
        )
        return StateCosts(list(tag_to_index), *matrices), emissions
