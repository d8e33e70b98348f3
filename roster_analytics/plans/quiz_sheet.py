"""Jobs over the published quiz sheet (``quiz_appearances``).

Each job takes a session and the folder holding the stored tables and returns
a lazy DataFrame.  The SQL constants state the same results in plain SQL over
tables registered under their own names; the test suite runs them with DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import COMPETITION
from ..functions.columns import club_key, search_key, search_key_of
from ..functions.ladder import level_ladder
from ..operators import pools, sheet as ops
from ..operators.ordering import with_position
from ..sources import tables

# Answer sheet of the Champions League as CTEs: clubs per player and the shown
# (modal) season count over distinct (club, count) pairs, lowest on a tie.
ANSWER_KEY_CTES = """
cl AS (
  SELECT * FROM quiz_appearances
  WHERE competition_name = 'Champions League' AND player_name IS NOT NULL
), key_teams AS (
  SELECT player_name,
         coalesce(list_sort(list(DISTINCT team_name) FILTER (WHERE team_name IS NOT NULL)),
                  []::VARCHAR[]) AS teams,
         max(number_of_seasons) AS max_seasons,
         CAST(count(DISTINCT number_of_seasons) AS INTEGER) AS n_counts
  FROM cl GROUP BY player_name
), pair_counts AS (
  SELECT player_name, number_of_seasons, count(*) AS n_pairs
  FROM (SELECT DISTINCT player_name, team_name, number_of_seasons FROM cl
        WHERE team_name IS NOT NULL AND number_of_seasons IS NOT NULL)
  GROUP BY player_name, number_of_seasons
), modes AS (
  SELECT player_name, number_of_seasons FROM (
    SELECT *, row_number() OVER (PARTITION BY player_name
                                 ORDER BY n_pairs DESC, number_of_seasons) AS rk
    FROM pair_counts) WHERE rk = 1
), answer_key AS (
  SELECT k.player_name, k.teams, CAST(len(k.teams) AS INTEGER) AS n_teams,
         m.number_of_seasons, k.max_seasons, k.n_counts
  FROM key_teams k LEFT JOIN modes m USING (player_name)
)"""

PLAYER_ANSWER_KEY_SQL = "WITH " + ANSWER_KEY_CTES + """
SELECT player_name, teams, n_teams, number_of_seasons FROM answer_key"""

EASY_LEVEL_ONE_ANSWERS_SQL = "WITH " + ANSWER_KEY_CTES + """
SELECT player_name, teams, n_teams, number_of_seasons FROM answer_key
WHERE player_name IN (SELECT player_name FROM cl WHERE number_of_seasons >= 17)"""

MODAL_SEASONS_SQL = "WITH " + ANSWER_KEY_CTES + """
SELECT player_name, number_of_seasons, max_seasons, n_counts FROM answer_key"""

ONE_CLUB_PLAYERS_SQL = "WITH " + ANSWER_KEY_CTES + """
SELECT player_name, teams[1] AS team_name, number_of_seasons FROM answer_key WHERE n_teams = 1"""

LATEST_GAME_DATE_SQL = """
SELECT max(game_date) AS latest_game_date, strftime(max(game_date), '%B %d, %Y') AS shown
FROM quiz_appearances WHERE competition_name = 'Champions League'"""

ELIGIBLE_PLAYERS_SQL = """
SELECT player_name, CAST(row_number() OVER (ORDER BY player_name) AS INTEGER) AS position
FROM (SELECT DISTINCT player_name FROM quiz_appearances
      WHERE competition_name = 'Champions League' AND number_of_seasons >= 17
        AND player_name IS NOT NULL)"""

TEAM_OPTIONS_SQL = """
SELECT team_name, CAST(row_number() OVER (ORDER BY team_name) AS INTEGER) AS position
FROM (SELECT DISTINCT team_name FROM quiz_appearances WHERE team_name IS NOT NULL)"""

PLAYER_TEAM_PAIRS_SQL = """
SELECT DISTINCT player_name, team_name, number_of_seasons FROM quiz_appearances
WHERE competition_name = 'Champions League' AND player_name IS NOT NULL AND team_name IS NOT NULL"""

# The difficulty ladder and per-player maxima, shared by the pool queries.
LADDER_CTES = """
ladder AS (
  SELECT d.difficulty, CAST(l.level AS INTEGER) AS level,
         CAST(d.start + 1 - l.level AS INTEGER) AS min_seasons
  FROM (VALUES ('Easy', 17), ('Normal', 14), ('Hard', 10)) d(difficulty, start)
  CROSS JOIN range(1, 11) l(level)
), maxima AS (
  SELECT player_name, max(number_of_seasons) AS max_seasons FROM quiz_appearances
  WHERE competition_name = 'Champions League' AND player_name IS NOT NULL
    AND number_of_seasons IS NOT NULL
  GROUP BY player_name
)"""

LEVEL_POOL_SIZES_SQL = "WITH " + LADDER_CTES + """,
sizes AS (
  SELECT l.difficulty, l.level, l.min_seasons, count(m.player_name) AS pool_size
  FROM ladder l LEFT JOIN maxima m ON m.max_seasons >= l.min_seasons
  GROUP BY l.difficulty, l.level, l.min_seasons
)
SELECT difficulty, level, min_seasons, pool_size,
       CASE WHEN level = 1 THEN pool_size ELSE pool_size - level END AS displayed,
       greatest(pool_size - level + 1, 0) AS remaining
FROM sizes"""

LEVEL_POOLS_SQL = "WITH " + LADDER_CTES + """
SELECT l.difficulty, l.level, m.player_name, m.max_seasons
FROM ladder l JOIN maxima m ON m.max_seasons >= l.min_seasons"""

ANSWER_KEY_BY_COMPETITION_SQL = """
WITH rows AS (
  SELECT * FROM quiz_appearances WHERE player_name IS NOT NULL AND competition_name IS NOT NULL
), key_teams AS (
  SELECT competition_name, player_name,
         coalesce(list_sort(list(DISTINCT team_name) FILTER (WHERE team_name IS NOT NULL)),
                  []::VARCHAR[]) AS teams
  FROM rows GROUP BY competition_name, player_name
), pair_counts AS (
  SELECT competition_name, player_name, number_of_seasons, count(*) AS n_pairs
  FROM (SELECT DISTINCT competition_name, player_name, team_name, number_of_seasons FROM rows
        WHERE team_name IS NOT NULL AND number_of_seasons IS NOT NULL)
  GROUP BY competition_name, player_name, number_of_seasons
), modes AS (
  SELECT competition_name, player_name, number_of_seasons FROM (
    SELECT *, row_number() OVER (PARTITION BY competition_name, player_name
                                 ORDER BY n_pairs DESC, number_of_seasons) AS rk
    FROM pair_counts) WHERE rk = 1
)
SELECT k.competition_name, k.player_name, k.teams, CAST(len(k.teams) AS INTEGER) AS n_teams,
       m.number_of_seasons
FROM key_teams k LEFT JOIN modes m USING (competition_name, player_name)"""

CLUB_TIMELINE_SQL = """
WITH spans AS (
  SELECT player_name, team_name, min(game_date) AS first_date, max(game_date) AS last_date,
         count(DISTINCT game_date) AS games
  FROM quiz_appearances
  WHERE competition_name = 'Champions League' AND player_name IS NOT NULL AND team_name IS NOT NULL
  GROUP BY player_name, team_name
)
SELECT *, CAST(row_number() OVER (PARTITION BY player_name
                                  ORDER BY first_date NULLS LAST, team_name) AS INTEGER) AS club_order
FROM spans"""

SEASON_COUNT_AUDIT_SQL = """
SELECT player_name, competition_name, stated, observed FROM (
  SELECT player_name, competition_name,
         coalesce(list_sort(list(DISTINCT number_of_seasons)
                            FILTER (WHERE number_of_seasons IS NOT NULL)), []::INTEGER[]) AS stated,
         CAST(count(DISTINCT year(game_date) - CASE WHEN month(game_date) < 7 THEN 1 ELSE 0 END)
              AS INTEGER) AS observed
  FROM quiz_appearances WHERE player_name IS NOT NULL
  GROUP BY player_name, competition_name)
WHERE len(stated) <> 1 OR stated[1] <> observed"""

PLAYER_LOOKUP_SQL = """
SELECT player_name, team_name, competition_name, game_date, number_of_seasons
FROM quiz_appearances
WHERE competition_name = 'Champions League'
  AND player_name IN (SELECT player_name FROM answer_submissions WHERE player_name IS NOT NULL)"""

CLUB_NAME_VARIANTS_SQL = r"""
WITH names AS (
  SELECT team_name FROM match_appearances WHERE team_name IS NOT NULL
  UNION ALL
  SELECT team_name FROM quiz_appearances WHERE team_name IS NOT NULL
), keyed AS (
  SELECT lower(regexp_replace(team_name, '^\s+|\s+$', '', 'g')) AS club_key, team_name FROM names
)
SELECT club_key, list_sort(list(DISTINCT team_name)) AS variants, count(*) AS n_rows
FROM keyed GROUP BY club_key HAVING count(DISTINCT team_name) >= 2"""


CLUB_CANONICAL_NAMES_SQL = r"""
WITH names AS (
  SELECT team_name FROM match_appearances WHERE team_name IS NOT NULL
  UNION ALL
  SELECT team_name FROM quiz_appearances WHERE team_name IS NOT NULL
), spellings AS (
  SELECT team_name, lower(regexp_replace(team_name, '^\s+|\s+$', '', 'g')) AS club_key, count(*) AS n FROM names GROUP BY ALL
)
SELECT team_name, club_key, first_value(team_name) OVER (PARTITION BY club_key ORDER BY n DESC, team_name) AS canonical_name
FROM spellings"""

SHEET_NAMESAKE_COLLISIONS_SQL = """
SELECT player_name, count(DISTINCT player_id)::INT AS n_players, list_sort(list(DISTINCT player_id)) AS player_ids
FROM quiz_players WHERE player_name = raw_name AND player_name IN (SELECT player_name FROM quiz_appearances)
GROUP BY player_name HAVING count(DISTINCT player_id) > 1"""

PLAYERS_OF_BOTH_CLUBS_SQL = """
WITH pairs AS (SELECT DISTINCT player_name, team_name FROM quiz_appearances
               WHERE competition_name = 'Champions League' AND player_name IS NOT NULL AND team_name IS NOT NULL)
SELECT a.team_name AS team_a, b.team_name AS team_b, player_name
FROM pairs a JOIN pairs b USING (player_name) WHERE a.team_name < b.team_name"""


def club_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every club spelling with the most common spelling of the same club."""
    names = (tables.feed(spark, data_dir).select("team_name").unionByName(tables.quiz_sheet(spark, data_dir).select("team_name"))
             .where(F.col("team_name").isNotNull()))
    spellings = names.groupBy("team_name").agg(F.count("*").alias("n")).withColumn("club_key", club_key("team_name"))
    common = spellings.groupBy("club_key").agg(F.min(F.struct(-F.col("n"), "team_name"))["team_name"].alias("canonical_name"))
    return spellings.join(common, "club_key").select("team_name", "club_key", "canonical_name")


def sheet_namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain names in the quiz sheet behind which several registered players stand."""
    unlabelled = tables.quiz_players(spark, data_dir).where("player_name = raw_name").groupBy("player_name").agg(
        F.array_sort(F.collect_set("player_id")).alias("player_ids")).where(F.size("player_ids") > 1)
    shown = tables.quiz_sheet(spark, data_dir).select("player_name").distinct()
    return unlabelled.join(shown, "player_name", "left_semi").select("player_name", F.size("player_ids").alias("n_players"), "player_ids")


def players_of_both_clubs(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """For every two clubs, the players who appeared for both; pairs are made inside each player's own list of clubs."""
    pairs = F.expr("""explode(flatten(transform(teams, (a, k) ->
        transform(slice(teams, k + 2, size(teams)), b -> struct(a as team_a, b as team_b)))))""")
    key = ops.answer_key(tables.quiz_sheet(spark, data_dir), competition)
    return key.select("player_name", pairs.alias("pair")).select("pair.team_a", "pair.team_b", "player_name")


def easy_level_one_answers(spark: SparkSession, data_dir: str, n: int = 17,
                           competition: str = COMPETITION) -> DataFrame:
    """Answer sheet of the players eligible for the first Easy level (17 seasons).

    One aggregation computes each player's clubs, shown count and maximum
    count, and the eligibility test is a filter on that maximum, so the sheet
    is scanned once and shuffled once.
    """
    rows = ops.in_competition(tables.quiz_sheet(spark, data_dir), competition)
    rows = rows.where(F.col("player_name").isNotNull())
    agg = ops.player_aggregates(rows, ["player_name"])
    return (agg.where(F.col("max_seasons") >= F.lit(int(n)))
            .select("player_name", "teams", "n_teams", "number_of_seasons"))


def latest_game_date(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Latest game date of the competition with its display string (one row)."""
    return ops.latest_game_date(tables.quiz_sheet(spark, data_dir), competition)


def eligible_players(spark: SparkSession, data_dir: str, n: int = 17,
                     competition: str = COMPETITION) -> DataFrame:
    """The pool a level with threshold ``n`` draws from, numbered by name."""
    return ops.eligible_players(tables.quiz_sheet(spark, data_dir), n, competition)


def player_answer_key(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """The answer sheet the quiz grades against."""
    return ops.answer_key(tables.quiz_sheet(spark, data_dir), competition)


def team_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every club a user may pick, over all competitions, in display order."""
    return ops.team_domain(tables.quiz_sheet(spark, data_dir))


def player_team_pairs(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Distinct (player, club, season count) rows of the competition."""
    return ops.player_team_pairs(tables.quiz_sheet(spark, data_dir), competition)


def modal_seasons(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Shown season count, largest count and number of distinct counts per player."""
    return ops.modal_seasons(tables.quiz_sheet(spark, data_dir), competition)


def level_pool_sizes(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Pool size, displayed count and remaining players of all 30 levels."""
    return pools.pool_sizes(tables.quiz_sheet(spark, data_dir), level_ladder(spark), competition)


def level_pools(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Eligible players of every difficulty and level."""
    return pools.level_pools(tables.quiz_sheet(spark, data_dir), level_ladder(spark), competition)


def one_club_players(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Players who played for exactly one club in the competition."""
    return ops.one_club_players(tables.quiz_sheet(spark, data_dir), competition)


def answer_key_by_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer sheet of every competition."""
    return ops.answer_key_by_competition(tables.quiz_sheet(spark, data_dir))


def club_timeline(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Each player's clubs in the order they first played for them."""
    return ops.club_timeline(tables.quiz_sheet(spark, data_dir), competition)


def season_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored season counts that disagree with the sheet's own dates."""
    return ops.season_count_audit(tables.quiz_sheet(spark, data_dir))


def player_lookup(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Competition rows of every player asked about in recorded submissions."""
    sheet = ops.in_competition(tables.quiz_sheet(spark, data_dir), competition)
    return ops.for_players(sheet, tables.submissions(spark, data_dir))


def player_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accent-, case- and spacing-insensitive search key of every player name."""
    names = (tables.quiz_sheet(spark, data_dir).where(F.col("player_name").isNotNull())
             .select("player_name").distinct())
    return names.select("player_name", search_key("player_name").alias("search_key"))


def player_search(spark: SparkSession, data_dir: str, search: str | None = " MÁR") -> DataFrame:
    """Players whose name contains the search string, closest names first; case, accents and spacing do not count.

    ``extra_chars`` is what a name's key has besides the searched one.  A blank search string finds nobody.
    """
    wanted = search_key_of(search) or ""
    found = (player_name_index(spark, data_dir).where(F.contains("search_key", F.lit(wanted)) & F.lit(wanted != ""))
             .select("player_name", (F.length("search_key") - len(wanted)).alias("extra_chars")))
    return (with_position(found, ["extra_chars", "player_name"])
            .select("player_name", "extra_chars", F.col("position").cast("int").alias("closeness_rank")))


def club_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club spellings that differ only in case or surrounding white space."""
    names = (tables.feed(spark, data_dir).select("team_name")
             .unionByName(tables.quiz_sheet(spark, data_dir).select("team_name"))
             .where(F.col("team_name").isNotNull()))
    return (names.groupBy(club_key("team_name").alias("club_key"))
            .agg(F.array_sort(F.collect_set("team_name")).alias("variants"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.size("variants") >= 2))
