"""Operators over the quiz sheet: one row per appearance with five columns.

``player_name, team_name, competition_name, game_date, number_of_seasons``.
Repeated rows never change a result: every operator deduplicates through its
aggregation.  Strings are compared exactly (case, accents and white space
matter) and sorted by code point, which is Spark's default binary ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import COMPETITION
from ..functions.columns import format_game_date, season_of_date
from .ordering import with_position

SHEET_COLUMNS = ["player_name", "team_name", "competition_name", "game_date", "number_of_seasons"]


def conform_appearances(df: DataFrame, columns: dict | None = None) -> DataFrame:
    """Project any appearance table onto the five sheet columns.

    ``columns`` maps sheet column names to source column names, so a table
    of any "who belonged to which group" shape can feed the quiz operators.
    """
    columns = columns or {}
    types = {"player_name": "string", "team_name": "string", "competition_name": "string",
             "game_date": "date", "number_of_seasons": "int"}
    return df.select(*[F.col(columns.get(c, c)).cast(types[c]).alias(c) for c in SHEET_COLUMNS])


def in_competition(df: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Rows of one competition, compared exactly."""
    return df.where(F.col("competition_name") == F.lit(competition))


def with_min_seasons(df: DataFrame, n: int) -> DataFrame:
    """Rows whose own season count is at least ``n`` (a null count never qualifies)."""
    return df.where(F.col("number_of_seasons") >= F.lit(int(n)))


def for_players(df: DataFrame, players: DataFrame | str) -> DataFrame:
    """Rows of the named players: one bound name, or a table with ``player_name``.

    A table of names is deduplicated first, so a name listed many times does
    not multiply rows; the semi join keeps each sheet row as often as it occurs.
    """
    if isinstance(players, str):
        return df.where(F.col("player_name") == F.lit(players))
    names = players.select("player_name").where(F.col("player_name").isNotNull()).distinct()
    return df.join(names, "player_name", "left_semi")


def latest_game_date(df: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Latest game date of the competition and its display string; always one row."""
    return (in_competition(df, competition)
            .agg(F.max("game_date").alias("latest_game_date"))
            .select("latest_game_date", format_game_date("latest_game_date").alias("shown")))


def player_maxima(df: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Each named player's largest non-null season count in the competition."""
    return (in_competition(df, competition)
            .where(F.col("player_name").isNotNull() & F.col("number_of_seasons").isNotNull())
            .groupBy("player_name")
            .agg(F.max("number_of_seasons").alias("max_seasons")))


def eligible_players(df: DataFrame, n: int = 17, competition: str = COMPETITION) -> DataFrame:
    """Players with at least one row of at least ``n`` seasons, numbered by name.

    The threshold is tested per row, so one qualifying row is enough even if
    the player's shown (modal) count is lower.
    """
    names = (with_min_seasons(in_competition(df, competition), n)
             .where(F.col("player_name").isNotNull())
             .select("player_name").distinct())
    return with_position(names, ["player_name"]).select("player_name", F.col("position").cast("int"))


def player_team_pairs(df: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Distinct (player, club, season count) rows; a null count is its own value."""
    return (in_competition(df, competition)
            .where(F.col("player_name").isNotNull() & F.col("team_name").isNotNull())
            .select("player_name", "team_name", "number_of_seasons").distinct())


def _mode_of_pairs(pairs: Column) -> Column:
    """Most frequent ``seasons`` among distinct (team, seasons) pairs, lowest on a tie."""
    values = F.array_distinct(F.transform(pairs, lambda p: p["seasons"]))
    ranked = F.transform(values, lambda v: F.struct(
        (-F.size(F.filter(pairs, lambda p: p["seasons"] == v))).alias("neg_pairs"), v.alias("seasons")))
    return F.array_min(ranked)["seasons"]


def player_aggregates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One aggregation pass per player: clubs, shown count, maximum and counts.

    ``collect_set`` is combined map-side, so a player with a huge number of
    rows still sends one small set per task through the shuffle.
    """
    pair = F.when(F.col("team_name").isNotNull() & F.col("number_of_seasons").isNotNull(),
                  F.struct(F.col("team_name").alias("team"), F.col("number_of_seasons").alias("seasons")))
    return (rows.groupBy(*keys)
            .agg(F.array_sort(F.collect_set("team_name")).alias("teams"),
                 F.collect_set(pair).alias("_pairs"),
                 F.max("number_of_seasons").alias("max_seasons"),
                 F.collect_set("number_of_seasons").alias("_counts"))
            .withColumn("n_teams", F.size("teams"))
            .withColumn("number_of_seasons", _mode_of_pairs(F.col("_pairs")).cast("int")))


def answer_key(df: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """The answer sheet: per player the sorted distinct clubs, their count and the shown seasons.

    Shown seasons are the mode over the player's distinct (club, count) pairs,
    smallest on a tie; each club is listed once even if it carries two counts.
    """
    rows = in_competition(df, competition).where(F.col("player_name").isNotNull())
    return player_aggregates(rows, ["player_name"]).select(
        "player_name", "teams", "n_teams", "number_of_seasons")


def answer_key_by_competition(df: DataFrame) -> DataFrame:
    """:func:`answer_key` for every competition in one pass."""
    rows = df.where(F.col("player_name").isNotNull() & F.col("competition_name").isNotNull())
    return player_aggregates(rows, ["competition_name", "player_name"]).select(
        "competition_name", "player_name", "teams", "n_teams", "number_of_seasons")


def modal_seasons(df: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Shown season count next to the maximum used for eligibility."""
    rows = in_competition(df, competition).where(F.col("player_name").isNotNull())
    return (player_aggregates(rows, ["player_name"])
            .select("player_name", "number_of_seasons", "max_seasons",
                    F.size("_counts").alias("n_counts")))


def team_domain(df: DataFrame) -> DataFrame:
    """Every club over all competitions, numbered in display (code point) order."""
    teams = df.where(F.col("team_name").isNotNull()).select("team_name").distinct()
    return with_position(teams, ["team_name"]).select("team_name", F.col("position").cast("int"))


def sorted_names(df: DataFrame, column: str) -> DataFrame:
    """Rows ordered ascending by code point of ``column`` (range-partitioned sort)."""
    return df.orderBy(F.col(column).asc_nulls_last())


def one_club_players(df: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Players whose answer holds exactly one club."""
    return (answer_key(df, competition).where(F.col("n_teams") == 1)
            .select("player_name", F.col("teams")[0].alias("team_name"), "number_of_seasons"))


def club_timeline(df: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Each player's clubs in the order first played for, with first/last date and games."""
    from pyspark.sql import Window
    spans = (in_competition(df, competition)
             .where(F.col("player_name").isNotNull() & F.col("team_name").isNotNull())
             .groupBy("player_name", "team_name")
             .agg(F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
                  F.count_distinct("game_date").alias("games")))
    w = Window.partitionBy("player_name").orderBy(F.col("first_date").asc_nulls_last(), "team_name")
    return spans.withColumn("club_order", F.row_number().over(w).cast("int"))


def season_count_audit(df: DataFrame) -> DataFrame:
    """(player, competition) pairs whose stated season count disagrees with their dates.

    Flags pairs with no stated count, several stated counts, or one count that
    differs from the number of distinct seasons (July to June) of their dates.
    """
    return (df.where(F.col("player_name").isNotNull())
            .groupBy("player_name", "competition_name")
            .agg(F.array_sort(F.collect_set("number_of_seasons")).alias("stated"),
                 F.count_distinct(season_of_date("game_date")).cast("int").alias("observed"))
            .where((F.size("stated") != 1) | (F.col("stated")[0] != F.col("observed")))
            .select("player_name", "competition_name", "stated", "observed"))
