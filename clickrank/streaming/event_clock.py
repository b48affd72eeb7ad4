"""Estimate the current day from events with unreliable client timestamps.

The current day is the latest one such that at least 10% of the open days' events are dated on or after it. The
estimate uses all events so far, deduplicated across deliveries, so no file or batch is evaluated in isolation. Events
too far ahead of the clock are ignored, which also bounds how far one batch can advance it.

Distinct events per day are counted with a bottom-k (KMV) sketch of their ID hashes. Each task emits only its sketch,
and the clock occupies one small row in Spark's state store.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming.state import GroupState

# Counts are exact for days with fewer events than this, and have about 10% relative error otherwise.
_SAMPLES_PER_DAY = 128
_QUORUM = 0.1


@dataclass(frozen=True)
class EventClock:
    """A quorum-based event-time clock that determines when days can be closed.

    Attributes:
        grace_days: number of full days that must follow a day before it can be closed.
        max_lead_days: events further ahead of the clock than this are ignored. After a longer gap in the data, the
            clock stalls, without data loss, until the job is restarted with a larger value.
        witnesses: minimum number of events required to advance the clock.
    """

    grace_days: int
    max_lead_days: int
    witnesses: int

    def days_over(self, events: DataFrame) -> DataFrame:
        """Emit the last closable `read_day` whenever the clock advances, given a stream of `event_id, read_day`."""
        samples = events.selectExpr(
            "unix_date(read_day) AS day",
            "xxhash64(event_id) / pow(2, 64) + 0.5D AS draw",
        )
        samples = samples.where("day > 0").mapInPandas(
            lambda batches: iter([_merge_bottom_k_samples(batches)]),
            "day int, draw double",
        )
        state_schema = "today int, days array<int>, draws array<double>"
        clock_updates = samples.withColumn("clock", lit(True)).groupBy("clock")
        clock_updates = clock_updates.applyInPandasWithState(
            self._tick, "day int", state_schema, "append", "NoTimeout"
        )
        return clock_updates.selectExpr("date_from_unix_date(day) AS read_day")

    def advanced(self, current_day: int | None, daily_counts: pd.Series) -> int | None:
        """Return the updated current day, or None if the clock cannot be initialized yet.

        `daily_counts` holds the event count of each open day, sorted by day. The clock initializes near the median
        event day, and only once 10% of the events fall on each side of a grace period. This prevents misdated events
        that happen to arrive first from initializing it.
        """
        if daily_counts.empty:
            return current_day
        anchor_day = (
            daily_counts.index[daily_counts.cumsum() >= daily_counts.sum() / 2][0]
            if current_day is None
            else current_day
        )
        window_counts = daily_counts.loc[
            anchor_day
            - self.grace_days
            - self.max_lead_days : anchor_day
            + self.max_lead_days
        ]
        quorum = _QUORUM * window_counts.sum()
        quorum_days = window_counts.index[
            window_counts.iloc[::-1].cumsum().iloc[::-1] >= max(quorum, self.witnesses)
        ]
        if quorum_days.empty:
            return current_day
        if current_day is None:
            return (
                int(quorum_days[-1])
                if window_counts.loc[: self._last_over(quorum_days[-1])].sum() >= quorum
                else None
            )
        return max(current_day, int(quorum_days[-1]))

    def _last_over(self, current_day: int) -> int:
        return current_day - self.grace_days - 1

    def _tick(
        self, _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        prev_day, days, hashes = state.get if state.exists else (None, [], [])
        new_samples = _merge_bottom_k_samples(batches)
        samples = _merge_bottom_k_samples(
            [new_samples, _build_sample_frame(days, hashes)]
        )
        if prev_day is not None:
            samples = samples[samples.day > self._last_over(prev_day)]
        by_day = samples.groupby("day").draw
        daily_counts = by_day.size().where(
            by_day.size() < _SAMPLES_PER_DAY, _SAMPLES_PER_DAY // by_day.max()
        )
        current_day = self.advanced(prev_day, daily_counts)
        # Spark cannot close a day later than the latest event in this batch.
        if (
            current_day is not None
            and self._last_over(current_day) > new_samples.day.max()
        ):
            current_day = prev_day
        state.update((current_day, samples.day.tolist(), samples.draw.tolist()))
        if current_day != prev_day:
            yield pd.DataFrame({"day": [self._last_over(current_day)]})


def _build_sample_frame(days: list[int], hashes: list[float]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "day": pd.Series(days, dtype="int32"),
            "draw": pd.Series(hashes, dtype="float64"),
        }
    )


def _merge_bottom_k_samples(batches: Iterable[pd.DataFrame]) -> pd.DataFrame:
    """Return the `_SAMPLES_PER_DAY` smallest distinct hashes per day. The result is independent of batch boundaries."""
    samples = _build_sample_frame([], [])
    for batch in batches:
        merged = pd.concat(
            [samples, batch[samples.columns]], ignore_index=True
        ).drop_duplicates()
        samples = merged.sort_values("draw").groupby("day").head(_SAMPLES_PER_DAY)
    return samples
