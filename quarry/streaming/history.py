"""Stream results from a key's whole history by a function of the caller's.

Spark's own stream aggregates fold rows in the order in which they arrive.  Where a result
depends on the order of events in time, and late events must correct it, the history has to be
kept.  :func:`results_of_history` keeps it and calls the caller's rule for what has changed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle

# (events of a stretch in order, first event after it or None) -> (start, value) pairs
Rule = Callable[[list[int], int | None], Iterable[tuple[int, int | None]]]


class _History(StatefulProcessor):
    """State of all keys that share the first one; ``rest`` are the others.

    Each call to the state costs more than the work on a short history, so the stretches that
    are known for these keys are read and written together.
    """

    def __init__(self, rule: Rule, keys: list[str]):
        self.rule, self.rest, self.row = rule, keys[1:], Row(*keys, "start", "value", "holds")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", "rests array<array<string>>, stretches array<array<long>>")
        self.stretches = handle.getMapState("stretches", "rest array<string>, stretch long", "events array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new: dict[tuple, dict[int, set[int]]] = {}
        for row in rows:
            new.setdefault(tuple(row[k] for k in self.rest), {}).setdefault(row["stretch"], set()).add(row["event"])
        stored = self.known.get()
        known = {tuple(rest): list(stretches) for rest, stretches in zip(*stored)} if stored else {}
        grown = False
        for rest, events in new.items():
            before = known.get(rest, [])
            after = sorted({*before, *events})
            grown |= len(after) > len(before)
            known[rest] = after
            for result in self._changes(rest, events, before, after):
                yield self.row(*key, *rest, *result)
        if grown:
            self.known.update(([list(rest) for rest in known], list(known.values())))

    def _changes(self, rest: tuple, new: dict[int, set[int]], before: list[int],
                 after: list[int]) -> Iterator[tuple[int, int | None, bool]]:
        # A stretch's last result may depend on the first event of the next one.
        touched = {*new, *(after[i - 1] for i in map(after.index, new) if i)}
        stored: dict[int, list[int]] = {}

        def old_events(stretch: int) -> list[int]:
            if stretch not in stored:
                stored[stretch] = list(self.stretches.getValue((list(rest), stretch))[0])
            return stored[stretch]

        old = self._results(before, touched, old_events)
        merged = {s: sorted(events.union(old_events(s) if s in before else ())) for s, events in new.items()}
        for stretch, events in merged.items():
            if stretch not in before or len(events) > len(old_events(stretch)):
                self.stretches.updateValue((list(rest), stretch), (events,))
        now = self._results(after, touched, lambda s: merged[s] if s in merged else old_events(s))
        for start, value in now.items():
            if start not in old or old[start] != value:
                yield start, value, True
        for start in old:
            if start not in now:
                yield start, None, False

    def _results(self, order: list[int], touched: set[int], events: Callable[[int], list[int]]) -> dict[int, int | None]:
        found: dict[int, int | None] = {}
        for stretch in touched.intersection(order):
            at = bisect_right(order, stretch)
            found.update(self.rule(events(stretch), events(order[at])[0] if at < len(order) else None))
        return found

    def close(self) -> None:
        pass


def results_of_history(events: DataFrame, keys: list[str], rule: Rule) -> DataFrame:
    """New, changed and withdrawn results of ``rule`` for the keys that a batch touches.

    ``events`` has the text columns ``keys``, ``event`` (a whole number that sorts like the
    events) and ``stretch`` (a whole number that never falls as ``event`` rises, such as the
    day).  Equal events count once.  ``rule`` gets the events of a stretch and the first one
    after it and returns (start, value) pairs, one for each start at most.  All keys with the same
    first one are handled in one task, so the first should be the one with the most values.  Only the stretches
    that new events fall into, and those before them, are read and judged again.

    Columns of the result: ``keys``, ``start``, ``value``, and ``holds``, which is false for a
    start that has no result any more.
    """
    schema = ", ".join(f"{k} string" for k in keys) + ", start long, value long, holds boolean"
    return events.select(*keys, "stretch", "event").groupBy(keys[0]).transformWithState(
        statefulProcessor=_History(rule, keys), outputStructType=schema, outputMode="Update", timeMode="None"
    )


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which state by user functions needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)
