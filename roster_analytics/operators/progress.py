"""Attempts, hint budgets and progress from recorded quiz activity.

The action log is split into attempts with window functions over each
session in ``(ts, event_id)`` order, so arrival order never matters:

* the difficulty in force is the last non-null ``set_difficulty`` value so far;
* a new attempt starts on the event after ``wrong`` or ``replay``, and at a
  ``set_difficulty`` that changes the difficulty in force (both at once count
  once);
* each attempt's hint allowance comes from the difficulty at its first event,
  and a hint request is granted while useful requests so far stay within it.

Progress of an attempt is the unbroken run of levels from level 1 whose latest
submission is correct.

These are scans in event order.  A session that one task can scan is scanned
whole.  Where the log holds longer ones, events are numbered globally in
``(session_id, ts, event_id)`` order and cut into segments of at most
``segment_events``.  Each event then carries what is known from its own segment
alone, which makes a segment a function from the state before it to the state
after it.  Composing these functions gives the state before every segment, and an
event's values follow from both by plain arithmetic, without another scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hint_allowance
from ..functions.ladder import LEVELS
from .ordering import with_position

# Longest run of one session's events scanned by a single task.
SEGMENT_EVENTS = 1_000_000

# State between two events: difficulty in force, whether the next event starts an attempt, and the running attempt's
# number, hint allowance and useful hint requests.
STATE = "struct<difficulty: string, ended: boolean, attempt: bigint, allowance: int, used: bigint>"


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event id; repeated deliveries of an event are identical rows."""
    return log.distinct()


def _segments(log: DataFrame, segment_events: int) -> tuple[DataFrame, bool]:
    """Distinct events with the segment ``_seg`` they are scanned in, and whether any session has several."""
    longest = log.groupBy("session_id").count().agg(F.max("count")).first()[0] or 0
    if longest <= segment_events:
        # Events are dealt by session once, which serves both the removal of repeats and the scan.
        return distinct_events(log.repartition("session_id")).withColumn("_seg", F.lit(0).cast("bigint")), False
    numbered = with_position(distinct_events(log), ["session_id", "ts", "event_id"], "_g")
    return numbered.withColumn("_seg", F.floor((F.col("_g") - 1) / F.lit(int(segment_events)))).drop("_g"), True


def _scan(events: DataFrame) -> DataFrame:
    """Add ``_here``: what an event's own segment says about it.

    ``n`` is its place in the segment, ``difficulty`` the last one chosen so far, ``boundaries`` the attempts that
    certainly started since the segment's first event, ``useful`` the useful hint requests.  ``last`` describes the
    latest such start; ``first`` the first choice of a difficulty, which may start an attempt as well, depending on
    the difficulty before the segment.  Both hold the useful requests before them.
    """
    order = Window.partitionBy("session_id", "_seg").orderBy("ts", "event_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (events.withColumn("_chosen", F.when(F.col("kind") == "set_difficulty", F.col("difficulty")))
              .withColumn("_useful", ((F.col("kind") == "hint") & F.coalesce(F.col("n_missing") > 0, F.lit(False))).cast("bigint"))
              .select("*", F.row_number().over(order).alias("_n"), F.last("_chosen", ignorenulls=True).over(upto).alias("_difficulty"),
                      F.last("_chosen", ignorenulls=True).over(before).alias("_held"), F.lag("kind").over(order).alias("_kind"),
                      F.sum("_useful").over(upto).alias("_requests")))
    starts = F.coalesce(F.col("_kind").isin("wrong", "replay"), F.lit(False)) | F.coalesce(F.col("_chosen") != F.col("_held"), F.lit(False))
    mark = F.struct(F.col("_n").alias("n"), F.col("_difficulty").alias("difficulty"), F.col("_starts").alias("starts"),
                    (F.col("_requests") - F.col("_useful")).alias("useful"))
    return (placed.withColumn("_starts", starts)
            .withColumn("_here", F.struct(
                F.col("_n").alias("n"), F.col("_difficulty").alias("difficulty"), F.col("_requests").alias("useful"),
                F.sum(F.col("_starts").cast("bigint")).over(upto).alias("boundaries"),
                F.last(F.when(F.col("_starts"), mark), ignorenulls=True).over(upto).alias("last"),
                F.first(F.when(F.col("_chosen").isNotNull(), mark), ignorenulls=True).over(upto).alias("first")))
            .drop("_chosen", "_n", "_difficulty", "_held", "_kind", "_requests", "_starts"))


def _state_after(state: Column, here: Column, kind: Column) -> Column:
    """The state after an event, from the state before its segment and what its segment says."""
    first, last = here["first"], here["last"]
    at_once = state["ended"] & (first["n"] == 1)
    changed = F.coalesce((first["difficulty"] != state["difficulty"]) & ~first["starts"] & ~at_once, F.lit(False))
    by_change = changed & F.coalesce(last["n"] < first["n"], F.lit(True))
    begun = by_change | last.isNotNull() | state["ended"]
    opening = (F.when(by_change, first["difficulty"]).when(last.isNotNull(), F.coalesce(last["difficulty"], state["difficulty"]))
               .otherwise(F.coalesce(F.when(first["n"] == 1, first["difficulty"]), state["difficulty"])))
    earlier = F.when(by_change, first["useful"]).when(last.isNotNull(), last["useful"]).otherwise(F.lit(0))
    return F.struct(
        F.coalesce(here["difficulty"], state["difficulty"]).alias("difficulty"), kind.isin("wrong", "replay").alias("ended"),
        (state["attempt"] + here["boundaries"] + state["ended"].cast("bigint") + changed.cast("bigint")).alias("attempt"),
        F.when(begun, hint_allowance(opening)).otherwise(state["allowance"]).alias("allowance"),
        (here["useful"] - earlier + F.when(begun, 0).otherwise(state["used"])).alias("used")).cast(STATE)


def _states_before(scanned: DataFrame, start: Column) -> DataFrame:
    """The state before each segment of each session: the segments' functions, composed in order."""
    ends = scanned.groupBy("session_id", "_seg").agg(F.max_by(F.struct("_here", "kind"), "_here.n").alias("end"))
    # A session has no more segments than the log.
    ordered = ends.groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct("_seg", "end"))).alias("_ends"))
    states = F.aggregate("_ends", F.array(start), lambda passed, piece: F.concat(passed, F.array(
        _state_after(F.element_at(passed, -1), piece["end"]["_here"], piece["end"]["kind"]))))
    return (ordered.select("session_id", F.explode(F.arrays_zip(F.col("_ends._seg").alias("_seg"), states.alias("_state"))).alias("_piece"))
            .where("_piece._seg is not null").select("session_id", "_piece.*"))


def assign_attempts(log: DataFrame, segment_events: int = SEGMENT_EVENTS) -> DataFrame:
    """Add ``attempt`` and the ``difficulty`` in force to every distinct event.

    ``_after`` and ``_useful`` carry the hint budget to :func:`hint_ledger`.
    """
    events, several = _segments(log, segment_events)
    scanned = _scan(events)
    # Before its first event a session stands as if an attempt 0 had just ended.
    start = F.struct(F.lit(None), F.lit(True), F.lit(0), F.lit(0), F.lit(0)).cast(STATE)
    if several:
        scanned = scanned.checkpoint()
        scanned = scanned.join(_states_before(scanned, start), ["session_id", "_seg"])
    state = F.col("_state") if several else start
    return (scanned.withColumn("_after", _state_after(state, F.col("_here"), F.col("kind")))
            .select("event_id", "session_id", "ts", "kind", "n_missing", "received_at", F.col("_after.difficulty").alias("difficulty"),
                    F.col("_after.attempt").cast("int").alias("attempt"), "_after", "_useful"))


def hint_ledger(attempts: DataFrame) -> DataFrame:
    """Add ``allowance``, ``granted`` and ``hints_left`` to events from :func:`assign_attempts`."""
    allowance, used = F.col("_after.allowance"), F.col("_after.used")
    return (attempts.withColumn("allowance", allowance)
            .withColumn("granted", (F.col("_useful") == 1) & (used <= allowance))
            .withColumn("hints_left", (allowance - F.least(used, allowance)).cast("int"))
            .drop("_after", "_useful"))


def attempt_progress(graded: DataFrame) -> DataFrame:
    """Per attempt: levels passed in an unbroken run from level 1 and the status.

    Only the latest submission of each level counts (by ``ts``, then id).
    ``completed`` at all levels passed, ``failed`` when the first unpassed level
    is ``wrong``, otherwise ``open``.
    """
    return attempt_levels(graded).drop("levels")


def attempt_levels(graded: DataFrame, *values: str) -> DataFrame:
    """:func:`attempt_progress` with ``levels``, a map from each level to ``verdict`` and ``values`` of the submission that counts."""
    latest = (graded.groupBy("session_id", "attempt", "level")
              .agg(F.max_by(F.struct("verdict", *values), F.struct("ts", "submission_id")).alias("_latest")))
    per_attempt = (latest.groupBy("session_id", "attempt")
                   .agg(F.map_from_entries(F.collect_list(F.struct("level", "_latest"))).alias("levels")))
    return progress_of_levels(per_attempt, F.transform_values("levels", lambda _, latest: latest["verdict"]), "levels")


def progress_of_levels(attempts: DataFrame, verdicts: Column, *kept: str) -> DataFrame:
    """Levels passed and status of attempts from a map of each level's latest verdict, next to the columns ``kept``."""
    attempts = attempts.withColumn("_v", verdicts)
    passed = F.aggregate(
        F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(0),
        lambda acc, lvl: F.when((acc == lvl - 1) & (F.try_element_at("_v", lvl) == "correct"), lvl)
        .otherwise(acc))
    status = (F.when(F.col("levels_passed") == LEVELS, F.lit("completed"))
              .when(F.try_element_at("_v", F.col("levels_passed") + 1) == "wrong", F.lit("failed"))
              .otherwise(F.lit("open")))
    return (attempts.withColumn("levels_passed", passed.cast("int"))
            .withColumn("status", status)
            .select("session_id", "attempt", "levels_passed", "status", *kept))
