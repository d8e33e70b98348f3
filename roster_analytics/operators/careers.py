"""Career analytics from the appearance feed: summaries, stints, moves and streaks.

Per-player sets (seasons, games, clubs) are bounded by a career's length, so
they are gathered with ``collect_set``, which combines map-side; a player with
a huge share of rows sends one small set per task through the shuffle.
Consecutive-season runs are found with the gaps-and-islands rule: within a
key, ``season - row_number()`` is constant along a run of consecutive seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .feed import current_appearances


def _current(feed: DataFrame, *columns: str) -> DataFrame:
    """The latest delivery of every appearance with the given columns, so that no others are sent along."""
    return current_appearances(feed.select("appearance_id", "loaded_at", *columns))


def career_summary(feed: DataFrame) -> DataFrame:
    """One line per player id: season span, seasons, games, clubs, minutes, competitions."""
    rows = _current(feed, "player_id", "game_id", "season", "team_name", "competition_name", "minutes", "is_qualifier").where(~F.col("is_qualifier"))
    # A player has one row per appearance by now. Sets of the few that a task holds would take more room than the rows.
    return (rows.drop("appearance_id", "loaded_at", "is_qualifier").repartition("player_id").groupBy("player_id")
            .agg(F.min("season").alias("first_season"), F.max("season").alias("last_season"),
                 F.size(F.collect_set("season")).alias("seasons"),
                 F.size(F.collect_set("game_id")).cast("long").alias("games"),
                 F.size(F.collect_set("team_name")).alias("clubs"),
                 F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("minutes"),
                 F.array_sort(F.collect_set("competition_name")).alias("competitions")))


def _islands(df: DataFrame, keys: list[str]) -> DataFrame:
    """Tag rows of distinct ``season`` per key with the run of consecutive seasons they belong to."""
    order = Window.partitionBy(*keys).orderBy("season")
    return df.withColumn("_run", F.col("season") - F.row_number().over(order))


def club_stints(feed: DataFrame) -> DataFrame:
    """Each player's maximal runs of consecutive seasons at a club, with games in the run."""
    rows = (_current(feed, "player_id", "game_id", "season", "team_name", "is_qualifier")
            .where(~F.col("is_qualifier") & F.col("team_name").isNotNull() & F.col("season").isNotNull()))
    per_season = (rows.groupBy("player_id", "team_name", "season")
                  .agg(F.collect_set("game_id").alias("_games")))
    return (_islands(per_season, ["player_id", "team_name"])
            .groupBy("player_id", "team_name", "_run")
            .agg(F.min("season").alias("first_season"), F.max("season").alias("last_season"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_games")))).cast("long").alias("games"))
            .drop("_run"))


def club_transfers(stints: DataFrame) -> DataFrame:
    """Moves from one stint's club to the next stint's club, counted over all players."""
    order = Window.partitionBy("player_id").orderBy("first_season", "last_season", "team_name")
    moves = (stints.withColumn("from_team", F.lag("team_name").over(order))
             .where(F.col("from_team").isNotNull() & (F.col("from_team") != F.col("team_name"))))
    return (moves.groupBy("from_team", F.col("team_name").alias("to_team"))
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("player_id").alias("players")))


def longest_season_streak(feed: DataFrame) -> DataFrame:
    """Longest run of consecutive non-qualifying seasons per (player, competition)."""
    keys = ["player_id", "competition_name"]
    seasons = (feed.where(~F.col("is_qualifier") & F.col("season").isNotNull())
               .select(*keys, "season").distinct())
    runs = (_islands(seasons, keys).groupBy(*keys, "_run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("season").alias("start")))
    best = F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start")))
    return (runs.groupBy(*keys)
            .agg(best.alias("_best"), F.sum("length").alias("seasons"))
            .select(*keys, F.col("_best.length").cast("int").alias("streak"),
                    (-F.col("_best.neg_start")).cast("int").alias("streak_start"),
                    F.col("seasons").cast("int")))


def season_rosters(feed: DataFrame) -> DataFrame:
    """Squad size, games, qualifying games and appearances per club, season and competition."""
    rows = _current(feed, "player_id", "game_id", "season", "team_name", "competition_name", "is_qualifier").where(F.col("team_name").isNotNull() & F.col("season").isNotNull())
    return (rows.groupBy("team_name", "season", "competition_name")
            .agg(F.count_distinct("player_id").alias("players"),
                 F.count_distinct("game_id").alias("games"),
                 F.count_distinct(F.when(F.col("is_qualifier"), F.col("game_id"))).alias("qualifier_games"),
                 F.count(F.lit(1)).alias("appearances")))


def namesake_report(feed: DataFrame) -> DataFrame:
    """Raw names carried by two or more player ids, with the ids and their nationalities."""
    named = feed.where(F.col("raw_name").isNotNull())
    ids = (named.groupBy("raw_name").agg(F.collect_set("player_id").alias("ids"))
           .where(F.size("ids") >= 2))
    nationalities = feed.groupBy("player_id").agg(F.collect_set("nationality").alias("nats"))
    per_name = ids.select("raw_name", F.explode("ids").alias("player_id")).join(nationalities, "player_id", "left")
    return (per_name.groupBy("raw_name")
            .agg(F.count(F.lit(1)).cast("int").alias("n_players"),
                 F.array_sort(F.collect_list("player_id")).alias("player_ids"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                     F.coalesce("nats", F.array().cast("array<string>")))))).alias("nationalities")))


def competition_overlap(feed: DataFrame) -> DataFrame:
    """Players per exact combination of competitions played (non-qualifying rows)."""
    sets = (feed.where(~F.col("is_qualifier")).groupBy("player_id")
            .agg(F.array_sort(F.collect_set("competition_name")).alias("competitions")))
    return sets.groupBy("competitions").agg(F.count(F.lit(1)).alias("players"))


def club_squad_turnover(feed: DataFrame) -> DataFrame:
    """Per club and season: squad size, players kept from the previous season and turnover.

    A squad is every player id with a latest delivery for the club in the
    season, in any competition.  ``returning`` counts squad members who also
    played for the club the season before; ``turnover`` is the share of new
    players, null when the club has no squad in the previous season.  The
    previous season is matched by an equi-join on (club, season + 1, player).
    """
    squad = (_current(feed, "player_id", "season", "team_name").where(F.col("team_name").isNotNull() & F.col("season").isNotNull())
             .select("team_name", "season", "player_id").distinct())
    before = squad.select("team_name", (F.col("season") + 1).alias("season"), "player_id", F.lit(1).alias("_kept"))
    sizes = squad.groupBy("team_name", "season").agg(F.count(F.lit(1)).alias("players"))
    previous = sizes.select("team_name", (F.col("season") + 1).alias("season"),
                            F.col("players").alias("previous_players"))
    kept = (squad.join(before, ["team_name", "season", "player_id"], "left")
            .groupBy("team_name", "season").agg(F.count("_kept").alias("returning")))
    return (sizes.join(kept, ["team_name", "season"]).join(previous, ["team_name", "season"], "left")
            .select("team_name", "season", "players", "previous_players", "returning",
                    (F.col("players") - F.col("returning")).alias("new_players"),
                    F.when(F.col("previous_players").isNotNull(),
                           (F.col("players") - F.col("returning")) / F.col("players")).alias("turnover")))
