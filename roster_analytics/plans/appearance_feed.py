"""Jobs over the raw appearance feed (``match_appearances``).

Jobs that keep a table write it through :class:`~roster_analytics.sources.store.TableStore`
below the session's shared storage folder (or ``store_dir`` when given) and
return a reader of what they stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from .. import COMPETITION
from ..operators import approx, careers, feed as ops
from ..session import new_run_dir
from ..sources import tables
from ..sources.store import TableStore

CURRENT_CTE = """
current AS (
  SELECT unnest(arg_max(m, loaded_at)) FROM match_appearances m GROUP BY appearance_id
)"""

CURRENT_APPEARANCES_SQL = "WITH " + CURRENT_CTE + """
SELECT appearance_id, game_id, player_id, raw_name, nationality, team_name, competition_name,
       game_date, season, is_qualifier, minutes, loaded_at FROM current"""

SEASON_COUNTS_SQL = """
SELECT player_id, competition_name, CAST(count(DISTINCT season) AS INTEGER) AS number_of_seasons
FROM match_appearances WHERE NOT is_qualifier AND season IS NOT NULL
GROUP BY player_id, competition_name"""

NAMESAKE_CTES = CURRENT_CTE + """,
per_id AS (
  SELECT player_id, max(raw_name) AS raw_name, max(nationality) AS nationality,
         min(season) AS first_season, max(season) AS last_season
  FROM current WHERE NOT is_qualifier AND raw_name IS NOT NULL GROUP BY player_id
), labels AS (
  SELECT player_id, raw_name, count(*) OVER (PARTITION BY raw_name) > 1 AS shared,
         CASE WHEN count(*) OVER (PARTITION BY raw_name) > 1
              THEN raw_name || ' (' || coalesce(nationality, 'unknown') || ', '
                   || coalesce(CAST(first_season AS VARCHAR), 'unknown') || '-'
                   || coalesce(CAST(last_season AS VARCHAR), 'unknown') || ', '
                   || CAST(player_id AS VARCHAR) || ')'
              ELSE raw_name END AS player_name
  FROM per_id
)"""

NAMESAKE_LABELS_SQL = "WITH " + NAMESAKE_CTES + """
SELECT player_id, raw_name, shared, player_name FROM labels"""

BUILD_QUIZ_SHEET_SQL = "WITH " + NAMESAKE_CTES + """,
counts AS (""" + SEASON_COUNTS_SQL + """)
SELECT c.appearance_id, l.player_name, c.team_name, c.competition_name, c.game_date,
       s.number_of_seasons
FROM current c JOIN labels l USING (player_id)
LEFT JOIN counts s USING (player_id, competition_name)
WHERE NOT c.is_qualifier"""

ANSWER_KEY_DIFF_SQL = """
WITH state_earlier AS (
  SELECT * FROM match_appearances WHERE loaded_at <= TIMESTAMP '2020-07-01'
  QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY loaded_at DESC) = 1
), named_earlier AS (
  SELECT player_id, max(raw_name) AS raw_name, max(nationality) AS nationality, min(season) AS s1, max(season) AS s2
  FROM state_earlier WHERE NOT is_qualifier AND raw_name IS NOT NULL GROUP BY player_id
), earlier AS (
  SELECT player_id, CASE WHEN count(*) OVER (PARTITION BY raw_name) = 1 THEN raw_name ELSE
           format('{} ({}, {}-{}, {})', raw_name, coalesce(nationality, 'unknown'), coalesce(s1::VARCHAR, 'unknown'),
                  coalesce(s2::VARCHAR, 'unknown'), player_id) END AS player_name,
         coalesce((SELECT list_sort(list(DISTINCT team_name)) FROM state_earlier s WHERE s.player_id = n.player_id AND NOT is_qualifier
                   AND competition_name = 'Champions League' AND team_name IS NOT NULL), []) AS teams
  FROM named_earlier n
), state_later AS (
  SELECT * FROM match_appearances WHERE loaded_at <= TIMESTAMP '9999-01-01'
  QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY loaded_at DESC) = 1
), named_later AS (
  SELECT player_id, max(raw_name) AS raw_name, max(nationality) AS nationality, min(season) AS s1, max(season) AS s2
  FROM state_later WHERE NOT is_qualifier AND raw_name IS NOT NULL GROUP BY player_id
), later AS (
  SELECT player_id, CASE WHEN count(*) OVER (PARTITION BY raw_name) = 1 THEN raw_name ELSE
           format('{} ({}, {}-{}, {})', raw_name, coalesce(nationality, 'unknown'), coalesce(s1::VARCHAR, 'unknown'),
                  coalesce(s2::VARCHAR, 'unknown'), player_id) END AS player_name,
         coalesce((SELECT list_sort(list(DISTINCT team_name)) FROM state_later s WHERE s.player_id = n.player_id AND NOT is_qualifier
                   AND competition_name = 'Champions League' AND team_name IS NOT NULL), []) AS teams
  FROM named_later n
)
SELECT player_id, coalesce(l.player_name, e.player_name) AS player_name,
       list_sort(list_filter(coalesce(l.teams, []), lambda t: NOT list_contains(coalesce(e.teams, []), t))) AS teams_added,
       list_sort(list_filter(coalesce(e.teams, []), lambda t: NOT list_contains(coalesce(l.teams, []), t))) AS teams_removed
FROM later l FULL JOIN earlier e USING (player_id)
WHERE coalesce(l.teams, []) <> coalesce(e.teams, [])"""

FEED_QUALITY_REPORT_SQL = """
WITH firsts AS (
  SELECT appearance_id, min(loaded_at) AS first_load FROM match_appearances GROUP BY appearance_id
), deliveries AS (
  SELECT d.appearance_id, d.loaded_at, d.loaded_at > f.first_load AS is_correction
  FROM (SELECT DISTINCT appearance_id, loaded_at FROM match_appearances) d JOIN firsts f USING (appearance_id)
), per_day AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS distinct_rows,
         count(*) FILTER (WHERE is_correction) AS corrections
  FROM deliveries GROUP BY CAST(loaded_at AS DATE)
), rows_per_day AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS n_rows,
         count(*) FILTER (WHERE game_date IS NOT NULL
                            AND loaded_at > CAST(game_date AS TIMESTAMP) + INTERVAL 30 DAY) AS late,
         count(*) FILTER (WHERE team_name IS NULL) AS null_team,
         count(*) FILTER (WHERE game_date IS NULL) AS null_date,
         count(*) FILTER (WHERE raw_name IS NULL) AS null_name
  FROM match_appearances GROUP BY CAST(loaded_at AS DATE)
)
SELECT r.load_date, r.n_rows, r.n_rows - p.distinct_rows AS repeated, p.corrections, r.late,
       r.null_team, r.null_date, r.null_name
FROM rows_per_day r JOIN per_day p USING (load_date)"""

APPEARANCE_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (appearance_id, loaded_at) * FROM match_appearances
           ORDER BY appearance_id, loaded_at),
g AS (
  SELECT appearance_id, CAST(count(*) AS INTEGER) AS deliveries,
         arg_min(d, loaded_at) AS f, arg_max(d, loaded_at) AS l
  FROM d GROUP BY appearance_id HAVING count(*) >= 2
)
SELECT appearance_id, deliveries, f.loaded_at AS first_loaded_at, l.loaded_at AS latest_loaded_at,
       f.team_name AS first_team_name, l.team_name AS latest_team_name,
       f.game_date AS first_game_date, l.game_date AS latest_game_date,
       list_sort(list_filter([
         CASE WHEN f.competition_name IS DISTINCT FROM l.competition_name THEN 'competition_name' END,
         CASE WHEN f.game_date IS DISTINCT FROM l.game_date THEN 'game_date' END,
         CASE WHEN f.minutes IS DISTINCT FROM l.minutes THEN 'minutes' END,
         CASE WHEN f.player_id IS DISTINCT FROM l.player_id THEN 'player_id' END,
         CASE WHEN f.season IS DISTINCT FROM l.season THEN 'season' END,
         CASE WHEN f.team_name IS DISTINCT FROM l.team_name THEN 'team_name' END],
         lambda x: x IS NOT NULL)) AS changed
FROM g"""

CAREER_SUMMARY_SQL = "WITH " + CURRENT_CTE + """
SELECT player_id, min(season) AS first_season, max(season) AS last_season,
       CAST(count(DISTINCT season) AS INTEGER) AS seasons, count(DISTINCT game_id) AS games,
       CAST(count(DISTINCT team_name) AS INTEGER) AS clubs,
       CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes,
       list_sort(list(DISTINCT competition_name)) AS competitions
FROM current WHERE NOT is_qualifier GROUP BY player_id"""

STINTS_CTES = CURRENT_CTE + """,
rows AS (
  SELECT * FROM current
  WHERE NOT is_qualifier AND team_name IS NOT NULL AND season IS NOT NULL
), seasons AS (
  SELECT DISTINCT player_id, team_name, season FROM rows
), runs AS (
  SELECT *, season - row_number() OVER (PARTITION BY player_id, team_name ORDER BY season) AS run
  FROM seasons
), stints AS (
  SELECT r.player_id, r.team_name, min(r.season) AS first_season, max(r.season) AS last_season,
         count(DISTINCT x.game_id) AS games
  FROM runs r JOIN rows x USING (player_id, team_name, season)
  GROUP BY r.player_id, r.team_name, r.run
)"""

CLUB_STINTS_SQL = "WITH " + STINTS_CTES + """
SELECT player_id, team_name, first_season, last_season, games FROM stints"""

CLUB_TRANSFERS_SQL = "WITH " + STINTS_CTES + """,
moves AS (
  SELECT player_id, team_name AS to_team,
         lag(team_name) OVER (PARTITION BY player_id
                              ORDER BY first_season, last_season, team_name) AS from_team
  FROM stints
)
SELECT from_team, to_team, count(*) AS moves, count(DISTINCT player_id) AS players
FROM moves WHERE from_team IS NOT NULL AND from_team <> to_team
GROUP BY from_team, to_team"""

LONGEST_SEASON_STREAK_SQL = """
WITH seasons AS (
  SELECT DISTINCT player_id, competition_name, season FROM match_appearances
  WHERE NOT is_qualifier AND season IS NOT NULL
), runs AS (
  SELECT player_id, competition_name,
         season - row_number() OVER (PARTITION BY player_id, competition_name ORDER BY season) AS run,
         season FROM seasons
), lengths AS (
  SELECT player_id, competition_name, count(*) AS length, min(season) AS start
  FROM runs GROUP BY player_id, competition_name, run
)
SELECT player_id, competition_name,
       CAST(max(length) AS INTEGER) AS streak,
       CAST(arg_min(start, (-length, start)) AS INTEGER) AS streak_start,
       CAST(sum(length) AS INTEGER) AS seasons
FROM lengths GROUP BY player_id, competition_name"""

SEASON_ROSTERS_SQL = "WITH " + CURRENT_CTE + """
SELECT team_name, season, competition_name, count(DISTINCT player_id) AS players,
       count(DISTINCT game_id) AS games,
       count(DISTINCT game_id) FILTER (WHERE is_qualifier) AS qualifier_games,
       count(*) AS appearances
FROM current WHERE team_name IS NOT NULL AND season IS NOT NULL
GROUP BY team_name, season, competition_name"""

NAMESAKE_REPORT_SQL = """
WITH names AS (
  SELECT raw_name, list_sort(list(DISTINCT player_id)) AS player_ids
  FROM match_appearances WHERE raw_name IS NOT NULL
  GROUP BY raw_name HAVING count(DISTINCT player_id) >= 2
), ids AS (
  SELECT raw_name, unnest(player_ids) AS player_id FROM names
)
SELECT n.raw_name, CAST(len(n.player_ids) AS INTEGER) AS n_players, n.player_ids,
       coalesce((SELECT list_sort(list(DISTINCT m.nationality)) FROM ids i
                 JOIN match_appearances m USING (player_id)
                 WHERE i.raw_name = n.raw_name AND m.nationality IS NOT NULL), []) AS nationalities
FROM names n"""

COMPETITION_OVERLAP_SQL = """
WITH sets AS (
  SELECT player_id, list_sort(list(DISTINCT competition_name)) AS competitions
  FROM match_appearances WHERE NOT is_qualifier GROUP BY player_id
)
SELECT competitions, count(*) AS players FROM sets GROUP BY competitions"""

CLUB_SQUAD_TURNOVER_SQL = "WITH " + CURRENT_CTE + """,
squad AS (
  SELECT DISTINCT team_name, season, player_id FROM current
  WHERE team_name IS NOT NULL AND season IS NOT NULL
), sizes AS (
  SELECT team_name, season, count(*) AS players FROM squad GROUP BY team_name, season
), kept AS (
  SELECT a.team_name, a.season, count(b.player_id) AS n_kept
  FROM squad a LEFT JOIN squad b
    ON a.team_name = b.team_name AND a.player_id = b.player_id AND b.season = a.season - 1
  GROUP BY a.team_name, a.season
)
SELECT s.team_name, s.season, s.players, p.players AS previous_players, k.n_kept AS "returning",
       s.players - k.n_kept AS new_players,
       CASE WHEN p.players IS NOT NULL THEN (s.players - k.n_kept) / s.players END AS turnover
FROM sizes s JOIN kept k USING (team_name, season)
LEFT JOIN sizes p ON p.team_name = s.team_name AND p.season = s.season - 1"""

LOAD_APPEARANCE_FEED_SQL = """
SELECT DISTINCT * FROM match_appearances
WHERE raw_name IS NOT NULL AND team_name IS NOT NULL AND game_date IS NOT NULL AND season IS NOT NULL"""


REPAIR_APPEARANCES_SQL = """
WITH latest AS (SELECT DISTINCT ON (appearance_id) * FROM match_appearances ORDER BY appearance_id, loaded_at DESC),
games AS (
  SELECT game_id, CASE WHEN count(DISTINCT game_date) = 1 THEN min(game_date) END AS its_date,
         CASE WHEN count(DISTINCT season) = 1 THEN min(season) END AS its_season FROM latest GROUP BY game_id
), players AS (
  SELECT player_id, CASE WHEN count(DISTINCT raw_name) = 1 THEN min(raw_name) END AS its_name,
         CASE WHEN count(DISTINCT nationality) = 1 THEN min(nationality) END AS its_nationality FROM latest GROUP BY player_id
), dated AS (
  SELECT l.*, coalesce(game_date, its_date) AS new_date,
         coalesce(season, its_season, year(coalesce(game_date, its_date)) - CASE WHEN month(coalesce(game_date, its_date)) < 7 THEN 1 ELSE 0 END) AS new_season
  FROM latest l JOIN games USING (game_id)
), clubs AS (
  SELECT player_id, competition_name, new_season, min(team_name) AS its_club FROM dated
  GROUP BY ALL HAVING count(DISTINCT team_name) = 1
), whole AS (
  SELECT d.*, coalesce(raw_name, its_name) AS new_name, coalesce(nationality, its_nationality) AS new_nationality,
         coalesce(team_name, its_club) AS new_club
  FROM dated d JOIN players USING (player_id) LEFT JOIN clubs USING (player_id, competition_name, new_season)
)
SELECT appearance_id, game_id, player_id, new_name AS raw_name, new_nationality AS nationality, new_club AS team_name, competition_name,
       new_date AS game_date, CAST(new_season AS INTEGER) AS season, is_qualifier, minutes, loaded_at,
       list_filter([CASE WHEN game_date IS NULL AND new_date IS NOT NULL THEN 'game_date' END,
                    CASE WHEN nationality IS NULL AND new_nationality IS NOT NULL THEN 'nationality' END,
                    CASE WHEN raw_name IS NULL AND new_name IS NOT NULL THEN 'raw_name' END,
                    CASE WHEN season IS NULL AND new_season IS NOT NULL THEN 'season' END,
                    CASE WHEN team_name IS NULL AND new_club IS NOT NULL THEN 'team_name' END], lambda c: c IS NOT NULL) AS filled
FROM whole"""


def _store(spark: SparkSession, job: str, store_dir: str | None) -> TableStore:
    return TableStore(spark, store_dir or new_run_dir(spark, job))


def current_appearances(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the deliveries into the stored table of every appearance's latest delivery."""
    store, feed = _store(spark, "current_appearances", store_dir), tables.feed(spark, data_dir)
    return store.merge("current_appearances", ops.current_appearances(feed), ["appearance_id"], ["loaded_at"]).select(*feed.columns)


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons with a non-qualifying game per player id and competition."""
    return ops.season_counts(tables.feed(spark, data_dir))


def namesake_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every player id, labelled when the raw name is shared."""
    return ops.namesake_labels(tables.feed(spark, data_dir))


def build_quiz_sheet(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the quiz sheet from the feed and store it as a new atomic version."""
    store = _store(spark, "build_quiz_sheet", store_dir)
    feed = tables.feed(spark, data_dir)
    # The latest deliveries feed both the labels and the sheet rows: keep them
    # for the duration of the write instead of shuffling the feed twice.
    current = ops.current_appearances(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return store.write("quiz_sheet", ops.build_quiz_sheet(feed, current))
    finally:
        current.unpersist()


def answer_key_diff(spark: SparkSession, data_dir: str, previous_at: str = "2020-07-01 00:00:00",
                    competition: str = COMPETITION) -> DataFrame:
    """Players whose answer changed since the quiz sheet built at ``previous_at``, with the clubs added and removed."""
    return ops.answer_changes(tables.feed(spark, data_dir), previous_at, competition)


def feed_quality_report(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Daily data-quality counts of the appearance feed."""
    return ops.feed_quality_report(tables.feed(spark, data_dir), late_days)


def appearance_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances delivered more than once, with first and latest values."""
    return ops.appearance_corrections(tables.feed(spark, data_dir))


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per player career."""
    return careers.career_summary(tables.feed(spark, data_dir))


def club_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's spells at each club."""
    return careers.club_stints(tables.feed(spark, data_dir))


def club_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between clubs, from consecutive stints."""
    return careers.club_transfers(careers.club_stints(tables.feed(spark, data_dir)))


def longest_season_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive seasons per player and competition."""
    return careers.longest_season_streak(tables.feed(spark, data_dir))


def season_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad size and games per club, season and competition."""
    return careers.season_rosters(tables.feed(spark, data_dir))


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw names shared by several player ids."""
    return careers.namesake_report(tables.feed(spark, data_dir))


def club_squad_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad size, returning players and turnover per club and season."""
    return careers.club_squad_turnover(tables.feed(spark, data_dir))


def competition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per combination of competitions."""
    return careers.competition_overlap(tables.feed(spark, data_dir))


def approx_players_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per competition and season."""
    return approx.approx_players_per_season(tables.feed(spark, data_dir))


def approx_season_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of season counts per competition."""
    return approx.approx_season_quantiles(tables.feed(spark, data_dir))


def heavy_hitter_clubs(spark: SparkSession, data_dir: str, min_share: float = 0.02) -> DataFrame:
    """Clubs holding a large share of all appearances."""
    return approx.heavy_hitter_clubs(tables.feed(spark, data_dir), min_share)


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of load delay after the game, per competition."""
    return approx.feed_latency_quantiles(tables.feed(spark, data_dir))


def load_appearance_feed(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Read the feed with its declared schema, store valid rows and quarantine the rest.

    Both outputs are written as new versions, so a rerun on the same files
    leaves the readable tables equal to the previous run's.
    """
    tables.check_columns(spark, data_dir, "match_appearances")
    store = _store(spark, "load_appearance_feed", store_dir)
    valid, quarantine = ops.split_valid(tables.feed(spark, data_dir))
    store.write("appearance_quarantine", quarantine)
    return store.write("appearances", valid)


def repair_appearances(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the latest deliveries, and next to them a copy whose gaps are filled from related rows; returns the copy."""
    store = _store(spark, "repair_appearances", store_dir)
    delivered = store.write("delivered_appearances", ops.current_appearances(tables.feed(spark, data_dir)))
    return store.write("repaired_appearances", ops.repair_appearances(delivered))
