"""Operators over the raw appearance feed (one row per delivery of an appearance).

A later delivery of the same ``appearance_id`` corrects the earlier one;
deliveries with the same ``(appearance_id, loaded_at)`` are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import season_of_date
from ..session import ensure_checkpoint_dir
from ..sources.store import combine_per_key, latest_per_key

REQUIRED_FIELDS = ["raw_name", "team_name", "game_date", "season"]
COMPARED_FIELDS = ["competition_name", "game_date", "minutes", "player_id", "season", "team_name"]


def current_appearances(feed: DataFrame) -> DataFrame:
    """The latest delivery of every appearance, all columns copied unchanged."""
    return latest_per_key(feed, ["appearance_id"], ["loaded_at"]).select(*feed.columns)


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct valid deliveries, and invalid rows with the first missing required field."""
    reason = F.lit(None).cast("string")
    for field in reversed(REQUIRED_FIELDS):
        reason = F.when(F.col(field).isNull(), F.lit(field)).otherwise(reason)
    marked = feed.withColumn("reason", reason)
    # Copies are equal in their key too, so each task finds those of its keys and holds no more than its share of the feed.
    valid = combine_per_key(marked.where(F.col("reason").isNull()).drop("reason"), ["appearance_id", "loaded_at"], DataFrame.distinct)
    quarantine = marked.where(F.col("reason").isNotNull())
    return valid, quarantine


def season_counts(feed: DataFrame) -> DataFrame:
    """Distinct seasons with a non-qualifying game per (player id, competition)."""
    return (feed.where(~F.col("is_qualifier") & F.col("season").isNotNull())
            .groupBy("player_id", "competition_name")
            .agg(F.count_distinct("season").cast("int").alias("number_of_seasons")))


def namesake_labels(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Display name of every player id: the raw name, labelled when several ids share it.

    A label adds nationality, first and last season and the id, with
    ``unknown`` for a missing part.  ``current`` may pass the latest
    deliveries when the caller already has them.
    """
    current = current if current is not None else current_appearances(feed)
    rows = current.where(~F.col("is_qualifier") & F.col("raw_name").isNotNull())
    per_id = (rows.groupBy("player_id")
              .agg(F.max("raw_name").alias("raw_name"), F.max("nationality").alias("nationality"),
                   F.min("season").alias("first_season"), F.max("season").alias("last_season")))
    # Ids per name with a combinable aggregate and a join (a shared name may
    # hold very many ids; adaptive execution splits a skewed join key).
    ids_per_name = per_id.groupBy("raw_name").agg(F.count(F.lit(1)).alias("_ids"))
    shared = F.col("_ids") > 1

    def part(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    label = F.concat(F.col("raw_name"), F.lit(" ("), part("nationality"), F.lit(", "), part("first_season"),
                     F.lit("-"), part("last_season"), F.lit(", "), F.col("player_id").cast("string"), F.lit(")"))
    return (per_id.join(ids_per_name, "raw_name").withColumn("shared", shared)
            .select("player_id", "raw_name", "shared",
                    F.when(F.col("shared"), label).otherwise(F.col("raw_name")).alias("player_name")))


def build_quiz_sheet(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The five-column quiz sheet (plus ``appearance_id``) from the raw feed.

    Labels and sheet rows both come from the latest deliveries; pass them as
    ``current`` (for example persisted) so they are computed once.
    """
    current = current if current is not None else current_appearances(feed)
    labels = namesake_labels(feed, current).select("player_id", "player_name")
    counts = season_counts(feed)
    rows = current.where(~F.col("is_qualifier"))
    return (rows.join(labels, "player_id")
            .join(counts, ["player_id", "competition_name"], "left")
            .select("appearance_id", "player_name", "team_name", "competition_name", "game_date",
                    "number_of_seasons"))


def answer_changes(feed: DataFrame, previous_at: str, competition: str) -> DataFrame:
    """Players whose clubs in the competition differ between the quiz sheets built at ``previous_at`` and now.

    One pass over the feed finds both states of every appearance: its latest delivery up to then, and its latest of all.
    """
    ensure_checkpoint_dir(feed.sparkSession)
    values = F.struct("player_id", "raw_name", "nationality", "team_name", "competition_name", "season", "is_qualifier")
    known = F.when(F.col("loaded_at") <= F.lit(previous_at).cast("timestamp_ntz"), F.col("loaded_at"))
    states = feed.groupBy("appearance_id").agg(F.max_by(values, known).alias("earlier"), F.max_by(values, "loaded_at").alias("later")).checkpoint()

    def answers(state: str) -> DataFrame:
        # Only players with a name are in the sheet.
        rows = states.where(F.col(state).isNotNull()).select(f"{state}.*")
        clubs = F.when(F.col("competition_name") == competition, F.col("team_name"))
        return (rows.where(~F.col("is_qualifier")).groupBy("player_id").agg(F.array_sort(F.collect_set(clubs)).alias(f"_{state}"))
                .join(namesake_labels(feed, rows).select("player_id", F.col("player_name").alias(f"_{state}_name")), "player_id"))

    none = F.array().cast("array<string>")
    earlier, later = F.coalesce("_earlier", none), F.coalesce("_later", none)
    return (answers("later").join(answers("earlier"), "player_id", "full").where(later != earlier)
            .select("player_id", F.coalesce("_later_name", "_earlier_name").alias("player_name"),
                    F.array_except(later, earlier).alias("teams_added"), F.array_except(earlier, later).alias("teams_removed")))


def fill_gaps(rows: DataFrame, source: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``rows`` with nulls of ``columns`` filled where all values in the rows of ``source`` with the same ``keys`` are equal."""
    # Only keys with a gap are joined, a small part of the table; count(a, b) leaves out rows with a null.
    gaps = F.expr(f"count(*) - count({', '.join(columns)})")
    facts = (source.select(*keys, *columns).distinct().groupBy(*keys)
             .agg(gaps.alias("_gaps"), *[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in columns])
             .where("_gaps > 0").drop("_gaps"))
    return (rows.join(facts, keys, "left").withColumns({c: F.coalesce(c, f"_{c}") for c in columns})
            .drop(*[f"_{c}" for c in columns]))


def repair_appearances(current: DataFrame) -> DataFrame:
    """The latest deliveries with gaps filled from related rows, and the names of the columns ``filled`` in each row.

    Date and season come from the same game, name and nationality from the same player; a season that is still
    missing follows from the date.  The club then comes from the player's other games of that competition and season.
    ``current`` is read several times: pass a stored table.
    """
    fillable = ["game_date", "nationality", "raw_name", "season", "team_name"]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fillable]))
    # Rows without a gap tell what is missing in others, but need not be sent anywhere themselves.
    complete, marked = current.where(F.size(missing) == 0), current.where(F.size(missing) > 0).withColumn("_missing", missing)
    dated = (fill_gaps(marked, current, ["game_id"], ["game_date", "season"])
             .withColumn("season", F.coalesce("season", season_of_date("game_date"))))
    named = fill_gaps(dated, current, ["player_id"], ["raw_name", "nationality"])
    squads = ["player_id", "competition_name", "season", "team_name"]
    filled = fill_gaps(named, complete.select(*squads).union(dated.select(*squads)), squads[:-1], ["team_name"])
    return (complete.withColumn("filled", missing)
            .union(filled.select(*current.columns, F.array_except("_missing", missing).alias("filled"))))


def feed_quality_report(feed: DataFrame, late_days: int = 30) -> DataFrame:
    """Daily delivery counts: rows, exact repeats, corrections, late rows and missing fields.

    Copies collapse first in a map-side combined aggregation per delivery
    (a group of copies may be huge); the window that finds each appearance's
    first load then runs over distinct deliveries only.
    """
    deadline = F.col("game_date").cast("timestamp_ntz") + F.make_dt_interval(days=F.lit(int(late_days)))
    late = F.col("game_date").isNotNull() & (F.col("loaded_at") > deadline)

    def n_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0))
    deliveries = (feed.groupBy("appearance_id", "loaded_at")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       n_if(late).alias("late"), n_if(F.col("team_name").isNull()).alias("null_team"),
                       n_if(F.col("game_date").isNull()).alias("null_date"),
                       n_if(F.col("raw_name").isNull()).alias("null_name"))
                  .withColumn("_first", F.min("loaded_at").over(Window.partitionBy("appearance_id"))))
    return (deliveries.groupBy(F.to_date("loaded_at").alias("load_date"))
            .agg(F.sum("copies").alias("n_rows"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
                 F.count(F.when(F.col("loaded_at") > F.col("_first"), 1)).alias("corrections"),
                 F.sum("late").cast("long").alias("late"), F.sum("null_team").cast("long").alias("null_team"),
                 F.sum("null_date").cast("long").alias("null_date"),
                 F.sum("null_name").cast("long").alias("null_name")))


def appearance_corrections(feed: DataFrame) -> DataFrame:
    """Appearances delivered at two or more load times, with first and latest values."""
    values = F.struct("loaded_at", *COMPARED_FIELDS)
    g = (feed.groupBy("appearance_id")
         .agg(F.size(F.collect_set("loaded_at")).alias("deliveries"),
              F.min_by(values, "loaded_at").alias("f"), F.max_by(values, "loaded_at").alias("l"))
         .where(F.col("deliveries") >= 2))
    changed = F.array_sort(F.filter(
        F.array(*[F.when(~F.equal_null(F.col(f"f.{c}"), F.col(f"l.{c}")), F.lit(c)) for c in COMPARED_FIELDS]),
        lambda x: x.isNotNull()))
    return g.select("appearance_id", F.col("deliveries").cast("int"),
                    F.col("f.loaded_at").alias("first_loaded_at"), F.col("l.loaded_at").alias("latest_loaded_at"),
                    F.col("f.team_name").alias("first_team_name"), F.col("l.team_name").alias("latest_team_name"),
                    F.col("f.game_date").alias("first_game_date"), F.col("l.game_date").alias("latest_game_date"),
                    changed.alias("changed"))
