"""Structured Streaming queries of the quiz and the appearance feed.

Every starter takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the running :class:`StreamingQuery`.  Restarting with the
same checkpoint resumes where the last committed micro-batch ended, with
state intact.  Sinks are exactly-once: either Spark's file sink (its metadata
log lists only committed files) or ``foreachBatch`` writes that are idempotent
for a batch id (keyed merges into a :class:`TableStore`, or storing each
batch of a log once), so a batch replayed after a failure changes nothing.

Stateful operators keep per-key state in the state store; for very large
state, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider before starting.  The session state stream always uses that provider.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import ntz_micros
from ..functions.ladder import LEVELS
from ..operators import feed as feed_ops
from ..operators import grading
from ..operators.progress import progress_of_levels
from ..sources.store import TableStore
from . import state


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def grade_stream(submissions: DataFrame, key: DataFrame, output: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append one graded row per distinct submission id to a Parquet file sink.

    Repeats are dropped with streaming deduplication on ``submission_id``;
    grading is a stateless stream-static join with the stored answer key.
    """
    graded = grading.grade_rows(submissions.dropDuplicates(["submission_id"]), key)
    writer = graded.select(*grading.GRADED_COLUMNS).writeStream.format("parquet").option("path", output)
    return _start(writer.outputMode("append"), checkpoint, trigger)


def session_state_stream(log: DataFrame, store: TableStore, table: str, checkpoint: str,
                         trigger: dict | None = None, idle_timeout: str | None = None,
                         segment_seconds: int = 3600) -> StreamingQuery:
    """Attempt, difficulty and hint budget per event, corrected as late events arrive.

    A session's events live in its state in segments of ``segment_seconds`` of
    event time; only values that are new or have changed are upserted by
    ``event_id`` (the newest batch wins).

    Without ``idle_timeout`` state is kept for good, so a late event always
    finds its session.  With it, for example ``"2 hours"``, a session's state
    ends once event time has moved on for that long after its last event.
    Events later than that are left out, and a session that goes on afterwards
    starts again at attempt 1.
    """
    events = _session_events(log).withColumn("event_time", F.timestamp_micros("ts_us"))
    if idle_timeout:
        events = events.withWatermark("event_time", idle_timeout)
    ledger = events.groupBy("session_id").transformWithStateInPandas(
        state.SessionLedger(segment_seconds * 1_000_000, expires=bool(idle_timeout)), state.LEDGER_OUTPUT, "Update",
        "EventTime" if idle_timeout else "None")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(table, batch.withColumn("_version", F.lit(batch_id)), ["event_id"], ["_version"])
    with _state_in_rocksdb(log.sparkSession):
        return _start(ledger.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def _session_events(log: DataFrame) -> DataFrame:
    return log.select("session_id", "event_id", ntz_micros("ts").alias("ts_us"), "kind", "difficulty", "n_missing")


def session_visits_stream(log: DataFrame, store: TableStore, table: str, checkpoint: str, trigger: dict | None = None,
                          idle_seconds: int = 120, segment_seconds: int = 3600) -> StreamingQuery:
    """Visits of every session, upserted by session and number as they grow or as late events change them.

    State is kept for good, so an event counts however late it is.  :func:`session_visits` reads the table.
    """
    visits = _session_events(log).groupBy("session_id").transformWithStateInPandas(
        state.SessionVisits(segment_seconds * 1_000_000, idle_seconds * 1_000_000), state.VISITS_OUTPUT, "Update", "None")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(table, batch.withColumn("_version", F.lit(batch_id)), ["session_id", "visit"], ["_version"])
    with _state_in_rocksdb(log.sparkSession):
        return _start(visits.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def session_visits(store: TableStore, table: str, idle_since: dt.datetime | None = None) -> DataFrame:
    """Stored visits; with ``idle_since`` only those whose last event is before it.

    While the stream runs, ``now - idle_seconds`` gives the closed visits: each shows up as soon as its user has been
    idle for so long, without waiting for another event.  Once the input has ended, all visits are closed.
    """
    at = lambda micros: F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.col(micros).cast("decimal(20,0)") * F.lit(decimal.Decimal("0.000001")))
    visits = store.read(table).where("events > 0").select(
        "session_id", "visit", at("first_us").alias("first_ts"), at("last_us").alias("last_ts"), "events", "correct", "wrong", "hints_granted")
    return visits.where(F.col("last_ts") < F.lit(idle_since).cast("timestamp_ntz")) if idle_since else visits


@contextmanager
def _state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which state with several parts needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def progress_stream(graded: DataFrame, store: TableStore, table: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Levels passed and status per attempt, kept current as graded submissions arrive.

    The state of an attempt is the latest verdict of each level.
    """
    latest = [F.max_by("verdict", F.when(F.col("level") == level, F.struct(ntz_micros("ts"), "submission_id"))).alias(f"_{level}")
              for level in range(1, LEVELS + 1)]
    verdicts = F.map_from_arrays(F.array(*map(F.lit, range(1, LEVELS + 1))), F.array(*[f"_{k}" for k in range(1, LEVELS + 1)]))
    rows = progress_of_levels(graded.groupBy("session_id", "attempt").agg(*latest), verdicts)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(table, batch.withColumn("_version", F.lit(batch_id)), ["session_id", "attempt"], ["_version"])
    return _start(rows.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def feed_upsert_stream(feed: DataFrame, store: TableStore, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of deliveries into the current table by ``appearance_id``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(table, batch, ["appearance_id"], ["loaded_at"])
    return _start(feed.writeStream.foreachBatch(upsert), checkpoint, trigger)


def latest_date_stream(feed: DataFrame, store: TableStore, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Latest game date and rows received per competition (a small complete-mode result)."""
    agg = (feed.where(F.col("competition_name").isNotNull()).groupBy("competition_name")
           .agg(F.max("game_date").alias("latest_game_date"), F.count(F.lit(1)).alias("n_rows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(table, batch)
    return _start(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


def season_counts_stream(feed: DataFrame, store: TableStore, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Distinct non-qualifying seasons per (player, competition), upserted as they change.

    The state per key is its set of seasons, bounded by the number of seasons.
    """
    agg = (feed.where(~F.col("is_qualifier") & F.col("season").isNotNull())
           .groupBy("player_id", "competition_name").agg(F.collect_set("season").alias("_seasons")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("player_id", "competition_name",
                            F.size("_seasons").cast("int").alias("number_of_seasons"),
                            F.lit(batch_id).alias("_version"))
        store.merge(table, rows, ["player_id", "competition_name"], ["_version"])
    return _start(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def daily_activity_stream(submissions: DataFrame, key: DataFrame, store: TableStore, table: str,
                          checkpoint: str, daily_counts, trigger: dict | None = None) -> StreamingQuery:
    """Daily activity updated as submissions arrive, however late.

    Each micro-batch stores its graded rows once in the ``<table>_graded`` log
    (partitioned by activity date), then recounts only the dates it touched
    from every stored row of those dates after removing repeated submissions,
    so repeats in later batches never count twice and no row is too late.
    """
    graded = grading.grade_rows(submissions, key).select(
        *grading.GRADED_COLUMNS, F.to_date("ts").alias("activity_date"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        store.write_batch(f"{table}_graded", batch, batch_id, partition_by=["activity_date"])
        days = [r[0] for r in batch.select("activity_date").distinct().collect()]
        batch.unpersist()
        if not days:
            return
        stored = (store.read_batches(f"{table}_graded").where(F.col("activity_date").isin(days))
                  .dropDuplicates(["submission_id"]))
        counts = daily_counts(stored).withColumn("_version", F.lit(batch_id))
        store.merge(table, counts, ["activity_date"], ["_version"])
    return _start(graded.writeStream.foreachBatch(publish), checkpoint, trigger)


def feed_validation_stream(feed: DataFrame, store: TableStore, valid: str, quarantine: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Route valid distinct deliveries and quarantined rows to their own logs in ``store``.

    Deduplication on ``(appearance_id, loaded_at)`` (identical copies) is
    stateful, so a repeat arriving in a later batch is dropped.  Each batch is
    stored once per log, so a replayed batch adds nothing.
    """
    reason = F.lit(None).cast("string")
    for field in reversed(feed_ops.REQUIRED_FIELDS):
        reason = F.when(F.col(field).isNull(), F.lit(field)).otherwise(reason)
    marked = feed.withColumn("reason", reason).dropDuplicates(["appearance_id", "loaded_at"])

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        store.write_batch(valid, batch.where(F.col("reason").isNull()).drop("reason"), batch_id)
        store.write_batch(quarantine, batch.where(F.col("reason").isNotNull()), batch_id)
        batch.unpersist()
    return _start(marked.writeStream.foreachBatch(route), checkpoint, trigger)
