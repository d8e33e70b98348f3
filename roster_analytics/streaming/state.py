"""The state of quiz sessions whose actions stream in.

A session's log is kept in segments of event time, each with its events and the
state of the session after it.  New events touch only the segments they belong
to.  Later segments are read again only while the state that reaches them has
changed, and only rows whose values changed are sent out.  Rows may arrive in any
order and more than once; the final values equal those of the batch job.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import ClassVar, NamedTuple

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.columns import HINT_ALLOWANCE

LEDGER_OUTPUT = ("event_id long, session_id long, attempt int, difficulty string, "
                 "granted boolean, hints_left int")
VISITS_OUTPUT = ("visit int, session_id long, first_us long, last_us long, events long, correct long, wrong long, "
                 "hints_granted long")
EVENTS = "event_ids array<long>, ts_us array<long>, kinds array<string>, chosen array<string>, n_missing array<int>"
CARRIED = "difficulty string, ended boolean, attempt int, allowance int, used int"


class Carried(NamedTuple):
    """What one event hands on to the next: ``ended`` says that the next one starts an attempt."""

    difficulty: str | None = None
    ended: bool = True
    attempt: int = 0
    allowance: int = 0
    used: int = 0


def ledger(events: Iterable[tuple], before: Carried) -> tuple[dict[int, tuple], Carried]:
    """Attempt, difficulty and hint budget per event id, and the state after the last event.

    ``events`` holds ``(event_id, ts_us, kind, chosen, n_missing)`` in any order.
    """
    rows = {}
    difficulty, ended, attempt, allowance, used = before
    for event_id, _, kind, chosen, n_missing in sorted(events, key=lambda e: (e[1], e[0])):
        chosen = chosen if kind == "set_difficulty" else None
        starts = ended or (chosen is not None and difficulty is not None and chosen != difficulty)
        difficulty = chosen if chosen is not None else difficulty
        if starts:
            attempt, allowance, used = attempt + 1, HINT_ALLOWANCE.get(difficulty, 0), 0
        useful = kind == "hint" and n_missing is not None and n_missing > 0
        used += useful
        rows[event_id] = attempt, difficulty, useful and used <= allowance, allowance - min(used, allowance)
        ended = kind in ("wrong", "replay")
    return rows, Carried(difficulty, ended, attempt, allowance, used)


class Visit(NamedTuple):
    """The visit that a session is in, up to some event; ``number`` 0 before the first."""

    number: int = 0
    first_us: int = 0
    last_us: int = 0
    events: int = 0
    correct: int = 0
    wrong: int = 0
    hints_granted: int = 0


def visits(events: Iterable[tuple], before: tuple, idle_us: int) -> tuple[dict[int, tuple], tuple]:
    """Visits by number, up to the last of ``events``, and what that event hands on: the fields of both tuples above.

    A visit ends when more than ``idle_us`` pass without an event.
    """
    ordered = sorted(events, key=lambda e: (e[1], e[0]))
    parts = len(Carried._fields)
    budgets, carried = ledger(ordered, Carried(*before[:parts]))
    visit, found = Visit(*before[parts:]), {}
    for event_id, ts_us, kind, *_ in ordered:
        if not visit.number or ts_us - visit.last_us > idle_us:
            visit = Visit(visit.number + 1, first_us=ts_us)
        visit = visit._replace(last_us=ts_us, events=visit.events + 1, correct=visit.correct + (kind == "correct"),
                               wrong=visit.wrong + (kind == "wrong"), hints_granted=visit.hints_granted + budgets[event_id][2])
        found[visit.number] = tuple(visit[1:])
    return found, (*carried, *visit)


class SessionLedger(StatefulProcessor):
    """Emits the values of a session's events as they become known or change.

    ``segment_us`` is the length of a segment.  With ``expires`` a session's state ends as soon as event time has
    passed its last event by the delay of the stream's watermark; a later event then starts the session anew.
    """

    columns: ClassVar[list[str]] = ["event_id", "session_id", "attempt", "difficulty", "granted", "hints_left"]
    carried_fields, start = CARRIED, tuple(Carried())
    # Values of a number that no longer exists; events never vanish.
    gone: ClassVar[tuple] = ()

    def __init__(self, segment_us: int, expires: bool = False):
        self.segment_us, self.expires = segment_us, expires

    def read(self, events: Iterable[tuple], before: tuple) -> tuple[dict[int, tuple], tuple]:
        """The values that a segment's events lead to, by number, and the state after them."""
        rows, after = ledger(events, Carried(*before))
        return rows, tuple(after)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.events = handle.getMapState("events", "segment long", EVENTS)
        self.carried = handle.getMapState("carried", "segment long", self.carried_fields)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fresh: dict[int, dict[int, tuple]] = {}
        for frame in rows:
            frame = frame[["event_id", "ts_us", "kind", "difficulty", "n_missing"]].astype(object)
            for event in frame.where(frame.notna(), None).itertuples(index=False, name=None):
                event_id, ts_us, kind, chosen, n_missing = event
                fresh.setdefault(int(ts_us) // self.segment_us, {})[int(event_id)] = (
                    int(event_id), int(ts_us), kind, chosen, None if n_missing is None else int(n_missing))
        changed = self.apply(fresh)
        if self.expires:
            self.expire_after(max(e[1] for events in fresh.values() for e in events.values()), timerValues)
        yield pd.DataFrame([(number, key[0], *values) for number, values in changed.items()], columns=self.columns)

    def apply(self, fresh: dict[int, dict[int, tuple]]) -> dict[int, tuple]:
        """Add new events by segment; returns the values that are new or have changed, by number."""
        after = {segment[0]: tuple(state) for segment, state in self.carried.iterator()}
        known_values: dict[int, tuple] = {}
        values: dict[int, tuple] = {}
        old = new = self.start
        for segment in sorted(after.keys() | fresh.keys()):
            if segment not in fresh and old == new:
                old = new = after[segment]
                continue
            known = {e[0]: e for e in zip(*self.events.getValue((segment,)))} if segment in after else {}
            known_values |= self.read(known.values(), old)[0]
            old = after.get(segment, old)
            if segment in fresh:
                known |= fresh[segment]
                self.events.updateValue((segment,), tuple(list(column) for column in zip(*known.values())))
            current, new = self.read(known.values(), new)
            values |= current
            if after.get(segment) != new:
                self.carried.updateValue((segment,), new)
        gone = {number: self.gone for number in known_values.keys() - values.keys()}
        return gone | {number: row for number, row in values.items() if known_values.get(number) != row}

    def expire_after(self, last_us: int, timerValues) -> None:
        """Let one timer run, which goes off when the watermark has passed the session's last event."""
        known = max((t for t in self.handle.listTimers()), default=0)
        expiry = max(last_us // 1000, timerValues.getCurrentWatermarkInMs()) + 1
        if expiry > known:
            if known:
                self.handle.deleteTimer(known)
            self.handle.registerTimer(expiry)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.events.clear()
        self.carried.clear()
        return iter(())

    def close(self) -> None:
        pass


class SessionVisits(SessionLedger):
    """Emits a session's visits as they become known or change; one that has become part of another has no events."""

    columns: ClassVar[list[str]] = ["visit", "session_id", *Visit._fields[1:]]
    carried_fields = CARRIED + ", " + ", ".join(f"{field} long" for field in Visit._fields)
    start, gone = (*Carried(), *Visit()), tuple(Visit()[1:])

    def __init__(self, segment_us: int, idle_us: int):
        super().__init__(segment_us)
        self.idle_us = idle_us

    def read(self, events: Iterable[tuple], before: tuple) -> tuple[dict[int, tuple], tuple]:
        return visits(events, before, self.idle_us)
