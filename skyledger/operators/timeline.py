"""As-of joins and counts within a time range, without ever forming pairs of rows.

Both sides are first reduced to one row per key and instant, then laid on a common timeline that
is cut into periods. An event near the start of a period is also copied into the one before, so
each period can be scanned alone. A task therefore sees the distinct instants of one key in one
period, no matter how many rows share a key or an instant.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.temporal import epoch_micros
from skyledger.operators.frames import named, union_all
from skyledger.operators.joins import Lookup, lookup_all

TIME_RESOLUTION = timedelta(microseconds=1)

# A period is this many search ranges long, so one event in this many is copied.
_RANGES_PER_PERIOD = 4


def join_nearest_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    row_time: str,
    event_time: str,
    nearest: timedelta,
    farthest: timedelta,
    prefer_lowest: Column,
) -> DataFrame:
    """Give each row the columns of the first event met on the way from `nearest` to `farthest`.

    Both are inclusive offsets from `row_time`; a negative `farthest` searches the past. Among
    simultaneous events the one with the lowest `prefer_lowest` wins. A row without a match, or
    with a null key or time, gets nulls.
    """
    search = _Search(keys, row_time, event_time, nearest, farthest)
    payload = F.struct(*(name for name in events.columns if name not in keys))
    event = F.struct(prefer_lowest.alias("preference"), payload.alias("payload"))
    timeline = search.timeline(
        rows, events.withColumn("_value", event), F.min("_value")
    )
    located = F.when(F.col("_value").isNotNull(), F.struct("_at", "_value.payload"))
    found = timeline.withColumn(
        "_next", F.last(located, ignorenulls=True).over(search.ahead())
    )
    matches = found.where(
        F.col("_asked") & (F.col("_next._at") - F.col("_at") <= search.reach)
    )
    answers = Lookup(matches.select(*keys, "_at", "_next.payload.*"), [*keys, "_at"])
    return search.attach(rows, [answers], row_id)


def aggregate_events_in_range(
    rows: DataFrame,
    events: DataFrame,
    summaries: Mapping[str, Sequence[str]],
    *,
    row_id: str,
    row_time: str,
    event_time: str,
    start: timedelta,
    end: timedelta,
    measure: str | None = None,
) -> DataFrame:
    """Summarise for each row the events from `start` to `end` after its time, both inclusive.

    `summaries` names each new column, with the keys that its events must share with the row. It is
    null if there are none. Otherwise it is a struct of their `count`, the times of the `first` and
    `second` of them, and the `highest` value of `measure`, if one is named.
    """
    answers = []
    for name, keys in summaries.items():
        search = _Search(keys, row_time, event_time, start, end)
        answers.append(
            Lookup(
                _aggregate_events(search, rows, events, event_time, name, measure),
                [*keys, "_at"],
            )
        )
    return search.attach(rows, answers, row_id)


def _aggregate_events(
    search: "_Search",
    rows: DataFrame,
    events: DataFrame,
    event_time: str,
    name: str,
    measure: str | None,
) -> DataFrame:
    fields = {"time": F.col(event_time)}
    at_instant = {"count": F.count("_value"), "time": F.min("_value.time")}
    if measure:
        fields["measure"], at_instant["measure"] = F.col(measure), F.max(
            "_value.measure"
        )
    valued = events.withColumn("_value", F.struct(*named(fields)))
    timeline = search.timeline(rows, valued, F.struct(*named(at_instant)))
    here = F.col("_value.count")
    time = F.col("_value.time")
    follower = F.when(here > 1, time).when(
        here == 1, F.min(time).over(search.ahead(strictly=True))
    )
    summary = {
        "count": F.col("_count"),
        "first": F.min(time).over(search.ahead()),
        "second": F.when(F.col("_count") > 1, F.min("_follower").over(search.ahead())),
    }
    if measure:
        summary["highest"] = search.highest_in_reach(F.col("_value.measure"))
    answers = (
        timeline.withColumns(
            {"_count": search.sum_in_reach(here), "_follower": follower}
        )
        .withColumn(name, F.struct(*named(summary)))
        .where(F.col("_asked") & (F.col("_count") > 0))
    )
    return answers.select(*search.keys, "_at", name)


def sliding_counts(
    events: DataFrame, keys: Sequence[str], time: str, length: timedelta
) -> DataFrame:
    """Per key and instant, its `events`, and the `load` from then until just before `length` later."""
    search = _Search(keys, time, time, timedelta(0), length - TIME_RESOLUTION)
    instants = (
        search.place_events(events, time).groupBy(*keys, "_period", "_at", time).count()
    )
    return (
        instants.withColumn("load", search.sum_in_reach(F.col("count")))
        .where(F.col("_period") == search.period_of(F.col("_at")))
        .select(*keys, time, F.col("count").alias("events"), "load")
    )


class _Search:
    """A search along the axis `_at`: microseconds, negated when the search runs backwards."""

    def __init__(
        self,
        keys: Sequence[str],
        row_time: str,
        event_time: str,
        start: timedelta,
        end: timedelta,
    ):
        direction = 1 if end >= start else -1
        self.keys = list(keys)
        self.reach = abs(end - start) // TIME_RESOLUTION
        self._period = max(self.reach, 1) * _RANGES_PER_PERIOD
        self._row_time = row_time
        self._event_time = event_time
        self._row_at = (
            epoch_micros(F.col(row_time)) + start // TIME_RESOLUTION
        ) * direction
        self._event_at = epoch_micros(F.col(event_time)) * direction
        self._scan = Window.partitionBy(*keys, "_period")

    def period_of(self, at: Column) -> Column:
        """The start of the period that holds a point of the axis."""
        return at - F.pmod(at, F.lit(self._period))

    def place_events(self, events: DataFrame, *columns: Column | str) -> DataFrame:
        """The events in their own `_period`, and also in the one before if it reaches them."""
        periods = F.array(
            self.period_of(F.col("_at")), self.period_of(F.col("_at") - self.reach)
        )
        return (
            events.dropna(subset=[*self.keys, self._event_time])
            .select(*self.keys, self._event_at.alias("_at"), *columns)
            .withColumn("_period", F.explode(F.array_distinct(periods)))
        )

    def timeline(
        self, rows: DataFrame, events: DataFrame, reduce_events: Column
    ) -> DataFrame:
        """One row per key, period and instant: its events' `_value`, and whether a row `_asked`."""
        questions = (
            rows.dropna(subset=[*self.keys, self._row_time])
            .select(*self.keys, self._row_at.alias("_at"), F.lit(True).alias("_asked"))
            .withColumn("_period", self.period_of(F.col("_at")))
        )
        candidates = self.place_events(events, F.lit(False).alias("_asked"), "_value")
        return (
            union_all([questions, candidates])
            .groupBy(*self.keys, "_period", "_at")
            .agg(F.max("_asked").alias("_asked"), reduce_events.alias("_value"))
        )

    def ahead(self, strictly: bool = False) -> WindowSpec:
        """The frame of this instant, unless `strictly`, and the later ones of its period."""
        backwards = self._scan.orderBy(F.desc("_at"))
        return backwards.rowsBetween(Window.unboundedPreceding, -1 if strictly else 0)

    def up_to(self, micros: int) -> WindowSpec:
        """The frame from the start of the period until that long after this instant."""
        return self._scan.orderBy("_at").rangeBetween(Window.unboundedPreceding, micros)

    def sum_in_reach(self, value: Column) -> Column:
        """The sum within reach, from two growing frames; a sliding one is summed anew for each row."""
        return (
            F.sum(value).over(self.up_to(self.reach))
            - F.sum(value).over(self.up_to(0))
            + value
        )

    def highest_in_reach(self, value: Column) -> Column:
        """The highest value within reach, again from growing frames only.

        If the axis is cut into cells as long as the reach, the range is the rest of this instant's
        cell plus the beginning of the next.
        """
        cell = F.col("_at") - F.pmod("_at", F.lit(max(self.reach, 1)))
        own_cell = Window.partitionBy(*self.keys, "_period", cell).orderBy(
            F.desc("_at")
        )
        last = F.max(F.struct(cell.alias("cell"), value.alias("value"))).over(
            self.up_to(self.reach)
        )
        return F.greatest(
            F.max(value).over(own_cell), F.when(last["cell"] > cell, last["value"])
        )

    def attach(
        self, rows: DataFrame, answers: Sequence[Lookup], row_id: str
    ) -> DataFrame:
        """Hand each instant's answer to the rows that asked for it."""
        asking = rows.withColumn("_at", self._row_at)
        return lookup_all(asking, answers, row_id).drop("_at")
