"""Jobs over recorded quiz activity: submissions, hint requests and the action log.

Grading always uses the Champions League answer key built from the quiz
sheet.  The SQL constants restate the results for DuckDB over the tables
registered under their own names; the tests compare them with the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import COMPETITION
from ..functions.columns import normalised_selection, ntz_micros, verdict
from ..functions.ladder import DIFFICULTIES, LEVEL_ONE_THRESHOLD, level_ladder
from ..operators import grading, pools, progress, sheet, text
from ..sources import tables
from .quiz_sheet import ANSWER_KEY_CTES, CLUB_CANONICAL_NAMES_SQL, LADDER_CTES, club_canonical_names

# Graded distinct submissions, as CTEs after the answer key.
GRADED_CTES = ANSWER_KEY_CTES + """,
subs AS (SELECT DISTINCT ON (submission_id) * FROM answer_submissions ORDER BY submission_id),
norm AS (
  SELECT s.*, list_sort(list_distinct(list_filter(coalesce(s.selection, []::VARCHAR[]),
                                                  lambda x: x IS NOT NULL))) AS sel
  FROM subs s
), graded AS (
  SELECT n.submission_id, n.session_id, n.attempt, n.level, n.player_name, n.ts,
         CASE WHEN k.teams IS NULL THEN 'unknown_player'
              WHEN len(n.sel) <> len(k.teams) THEN 'pending'
              WHEN n.sel = k.teams THEN 'correct' ELSE 'wrong' END AS verdict,
         CASE WHEN k.teams IS NOT NULL THEN list_sort(list_filter(k.teams, lambda x: list_contains(n.sel, x))) END AS matched,
         CASE WHEN k.teams IS NOT NULL THEN list_sort(list_filter(n.sel, lambda x: NOT list_contains(k.teams, x))) END AS wrong_teams,
         CASE WHEN k.teams IS NOT NULL THEN list_sort(list_filter(k.teams, lambda x: NOT list_contains(n.sel, x))) END AS missing,
         CASE WHEN k.teams IS NOT NULL THEN CAST(len(list_filter(k.teams, lambda x: list_contains(n.sel, x))) AS INTEGER) END AS score
  FROM norm n LEFT JOIN answer_key k USING (player_name)
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, attempt, level
                                 ORDER BY ts DESC, submission_id DESC) AS rk
    FROM graded) WHERE rk = 1
), attempt_difficulty AS (
  SELECT DISTINCT session_id, attempt, difficulty FROM quiz_sessions
)"""

GRADE_SUBMISSIONS_SQL = "WITH " + GRADED_CTES + """
SELECT submission_id, session_id, attempt, level, player_name, ts, verdict, matched, wrong_teams,
       missing, score FROM graded"""

ATTEMPT_PROGRESS_CTES = GRADED_CTES + """,
passes AS (
  SELECT session_id, attempt,
         list(level ORDER BY level) FILTER (WHERE verdict = 'correct') AS correct_levels,
         map_from_entries(list((level, verdict))) AS verdicts
  FROM latest GROUP BY session_id, attempt
), progress AS (
  SELECT session_id, attempt,
         CAST((SELECT coalesce(min(l), 11) FROM range(1, 12) r(l)
               WHERE NOT list_contains(coalesce(correct_levels, []), l)) - 1 AS INTEGER) AS levels_passed,
         verdicts
  FROM passes
), attempt_progress AS (
  SELECT session_id, attempt, levels_passed,
         CASE WHEN levels_passed = 10 THEN 'completed'
              WHEN verdicts[levels_passed + 1] = 'wrong' THEN 'failed'
              ELSE 'open' END AS status
  FROM progress
)"""

ATTEMPT_PROGRESS_SQL = "WITH " + ATTEMPT_PROGRESS_CTES + """
SELECT session_id, attempt, levels_passed, status FROM attempt_progress"""

# Attempts and the hint ledger of the action log.
LEDGER_CTES = """
ev AS (SELECT DISTINCT ON (event_id) * FROM play_log ORDER BY event_id),
marked AS (
  SELECT *,
    last_value(CASE WHEN kind = 'set_difficulty' THEN difficulty END IGNORE NULLS) OVER (
      PARTITION BY session_id ORDER BY ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS diff_now,
    last_value(CASE WHEN kind = 'set_difficulty' THEN difficulty END IGNORE NULLS) OVER (
      PARTITION BY session_id ORDER BY ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS diff_before,
    lag(kind) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS prev_kind
  FROM ev
), bounded AS (
  SELECT *,
    CASE WHEN coalesce(prev_kind IN ('wrong', 'replay'), false)
           OR (kind = 'set_difficulty' AND difficulty IS NOT NULL AND diff_before IS NOT NULL
               AND difficulty <> diff_before) THEN 1 ELSE 0 END AS b
  FROM marked
), attempts AS (
  SELECT event_id, session_id, ts, kind, n_missing, diff_now AS difficulty,
    CAST(1 + sum(b) OVER (PARTITION BY session_id ORDER BY ts, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS attempt
  FROM bounded
), budget AS (
  SELECT *,
    CASE first_value(difficulty) OVER (PARTITION BY session_id, attempt ORDER BY ts, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      WHEN 'Easy' THEN 3 WHEN 'Normal' THEN 2 WHEN 'Hard' THEN 1 ELSE 0 END AS allowance,
    CASE WHEN kind = 'hint' AND coalesce(n_missing > 0, false) THEN 1 ELSE 0 END AS useful
  FROM attempts
), used AS (
  SELECT *, sum(useful) OVER (PARTITION BY session_id, attempt ORDER BY ts, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_used
  FROM budget
), ledger AS (
  SELECT event_id, session_id, ts, kind, n_missing, attempt, difficulty,
         useful = 1 AND n_used <= allowance AS granted,
         CAST(allowance - least(n_used, allowance) AS INTEGER) AS hints_left
  FROM used
)"""

SESSION_ATTEMPTS_SQL = "WITH " + LEDGER_CTES + """
SELECT event_id, session_id, ts, kind, attempt, difficulty FROM attempts"""

HINT_LEDGER_SQL = "WITH " + LEDGER_CTES + """
SELECT event_id, session_id, attempt, difficulty, granted, hints_left FROM ledger"""

HINT_USAGE_BY_DIFFICULTY_SQL = "WITH " + LEDGER_CTES + """
SELECT difficulty, count(*) AS requests,
       count(*) FILTER (WHERE granted) AS granted,
       count(*) FILTER (WHERE NOT granted AND n_missing > 0) AS no_budget,
       count(*) FILTER (WHERE n_missing IS NULL OR n_missing <= 0) AS nothing_missing,
       count(DISTINCT (session_id, attempt)) FILTER (WHERE granted) AS attempts_with_hint
FROM ledger WHERE kind = 'hint' GROUP BY difficulty"""

SESSION_SUMMARY_SQL = "WITH " + LEDGER_CTES + """
SELECT session_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(max(attempt) AS INTEGER) AS attempts,
       count(*) FILTER (WHERE kind = 'correct') AS correct,
       count(*) FILTER (WHERE kind = 'wrong') AS wrong,
       count(*) FILTER (WHERE kind = 'replay') AS replays,
       count(*) FILTER (WHERE granted) AS hints_granted,
       arg_max_null(difficulty, (ts, event_id)) AS final_difficulty
FROM ledger GROUP BY session_id"""

ATTEMPT_SUMMARY_SQL = "WITH " + LEDGER_CTES + """,
per_attempt AS (
  SELECT session_id, attempt, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
         count(*) FILTER (WHERE kind = 'correct') AS correct,
         count(*) FILTER (WHERE granted) AS hints_granted,
         arg_min_null(difficulty, (ts, event_id)) AS difficulty,
         arg_max(kind, (ts, event_id)) AS last_kind
  FROM ledger GROUP BY session_id, attempt
), last_attempt AS (
  SELECT session_id, max(attempt) AS last_attempt FROM ledger GROUP BY session_id
)
SELECT p.session_id, p.attempt, p.first_ts, p.last_ts, p.events, p.correct, p.hints_granted, p.difficulty,
       CASE WHEN p.last_kind IN ('wrong', 'replay') THEN p.last_kind
            WHEN p.attempt < l.last_attempt THEN 'difficulty_change'
            ELSE 'open' END AS ended_by
FROM per_attempt p JOIN last_attempt l USING (session_id)"""

LEVEL_PASS_RATES_SQL = "WITH " + GRADED_CTES + """
SELECT d.difficulty, l.level, count(*) AS reached,
       count(*) FILTER (WHERE verdict = 'correct') AS passed,
       count(*) FILTER (WHERE verdict = 'wrong') AS failed,
       CASE WHEN count(*) FILTER (WHERE verdict IN ('correct', 'wrong')) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE verdict = 'correct'))::DOUBLE
                 / count(*) FILTER (WHERE verdict IN ('correct', 'wrong')) END AS pass_rate
FROM latest l JOIN attempt_difficulty d USING (session_id, attempt)
WHERE d.difficulty IS NOT NULL
GROUP BY d.difficulty, l.level"""

PLAYER_QUESTION_STATS_SQL = "WITH " + GRADED_CTES + """
SELECT player_name, count(*) AS asked,
       count(*) FILTER (WHERE verdict = 'correct') AS correct,
       count(*) FILTER (WHERE verdict = 'wrong') AS wrong,
       count(*) FILTER (WHERE verdict = 'pending') AS pending,
       (count(*) FILTER (WHERE verdict = 'correct'))::DOUBLE / count(*) AS correct_rate
FROM latest WHERE verdict <> 'unknown_player' GROUP BY player_name"""

DAILY_ACTIVITY_SQL = "WITH " + GRADED_CTES + """
SELECT CAST(ts AS DATE) AS activity_date, count(DISTINCT session_id) AS sessions,
       count(DISTINCT submission_id) AS submissions,
       count(*) FILTER (WHERE verdict = 'correct') AS correct,
       count(*) FILTER (WHERE verdict = 'wrong') AS wrong,
       count(*) FILTER (WHERE verdict = 'pending') AS pending,
       count(*) FILTER (WHERE verdict = 'unknown_player') AS unknown_player
FROM graded GROUP BY CAST(ts AS DATE)"""

COMMON_WRONG_CLUBS_SQL = "WITH " + GRADED_CTES + """,
picks AS (
  SELECT player_name, unnest(wrong_teams) AS team_name FROM graded WHERE verdict = 'wrong'
), counted AS (
  SELECT player_name, team_name, count(*) AS times FROM picks GROUP BY player_name, team_name
)
SELECT player_name, position, team_name, times FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY player_name ORDER BY times DESC, team_name)
                 AS INTEGER) AS position
  FROM counted) WHERE position <= 3"""

ATTEMPT_OUTCOMES_SQL = "WITH " + ATTEMPT_PROGRESS_CTES + """
SELECT d.difficulty, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'open') AS still_open,
       avg(levels_passed) AS mean_levels, max(levels_passed) AS max_levels
FROM attempt_progress p LEFT JOIN attempt_difficulty d USING (session_id, attempt)
GROUP BY d.difficulty"""

HINT_EFFECTIVENESS_SQL = "WITH " + ANSWER_KEY_CTES + """,
req AS (
  SELECT r.*, k.teams,
         list_sort(list_distinct(list_filter(coalesce(r.selection, []::VARCHAR[]),
                                             lambda x: x IS NOT NULL))) AS sel,
         coalesce(r.hints_left, 0) AS hints
  FROM hint_requests r LEFT JOIN answer_key k USING (player_name)
), served AS (
  SELECT *, teams IS NOT NULL AND hints > 0
            AND len(list_filter(teams, lambda x: NOT list_contains(sel, x))) > 0 AS granted
  FROM req
), after AS (
  SELECT *, CASE WHEN teams IS NULL THEN 'unknown_player'
                 WHEN len(sel) + CASE WHEN granted THEN 1 ELSE 0 END <> len(teams) THEN 'pending'
                 WHEN granted AND len(list_filter(sel, lambda x: NOT list_contains(teams, x))) = 0
                      THEN 'correct'
                 WHEN NOT granted AND sel = teams THEN 'correct'
                 ELSE 'wrong' END AS verdict
  FROM served
), attempt_difficulty AS (SELECT DISTINCT session_id, attempt, difficulty FROM quiz_sessions)
SELECT d.difficulty, count(*) AS requests,
       count(*) FILTER (WHERE granted) AS granted,
       count(*) FILTER (WHERE granted AND verdict = 'correct') AS then_correct,
       count(*) FILTER (WHERE granted AND verdict = 'wrong') AS then_wrong,
       count(*) FILTER (WHERE granted AND verdict = 'pending') AS then_pending,
       count(*) FILTER (WHERE NOT granted) AS refused
FROM after a LEFT JOIN attempt_difficulty d USING (session_id, attempt)
GROUP BY d.difficulty"""

SUBMISSION_ELIGIBILITY_AUDIT_SQL = "WITH " + LADDER_CTES + """,
subs AS (SELECT DISTINCT ON (submission_id) * FROM answer_submissions ORDER BY submission_id),
attempt_difficulty AS (SELECT DISTINCT session_id, attempt, difficulty FROM quiz_sessions),
asked AS (
  SELECT session_id, attempt, player_name, count(DISTINCT level) AS n_levels
  FROM subs GROUP BY session_id, attempt, player_name
)
SELECT s.submission_id, s.session_id, s.attempt, s.level, d.difficulty,
       coalesce(d.difficulty IN ('Easy', 'Normal', 'Hard') AND m.max_seasons >= l.min_seasons,
                false) AS eligible,
       a.n_levels > 1 AS repeated_player
FROM subs s
LEFT JOIN attempt_difficulty d USING (session_id, attempt)
LEFT JOIN ladder l ON l.difficulty = d.difficulty AND l.level = s.level
LEFT JOIN maxima m ON m.player_name = s.player_name
JOIN asked a ON a.session_id = s.session_id AND a.attempt = s.attempt
            AND a.player_name = s.player_name"""

REMAINING_CANDIDATES_SQL = "WITH " + LADDER_CTES + """,
sizes AS (
  SELECT l.difficulty, l.level, l.min_seasons, count(m.player_name) AS pool_size
  FROM ladder l LEFT JOIN maxima m ON m.max_seasons >= l.min_seasons
  GROUP BY l.difficulty, l.level, l.min_seasons
),
subs AS (SELECT DISTINCT ON (submission_id) * FROM answer_submissions ORDER BY submission_id),
attempt_difficulty AS (SELECT DISTINCT session_id, attempt, difficulty FROM quiz_sessions),
levels AS (
  SELECT DISTINCT s.session_id, s.attempt, s.level, d.difficulty
  FROM subs s JOIN attempt_difficulty d USING (session_id, attempt)
  WHERE d.difficulty IN ('Easy', 'Normal', 'Hard')
),
asked AS (
  SELECT a.session_id, a.attempt, a.first_level, m.max_seasons FROM (
    SELECT session_id, attempt, player_name, min(level) AS first_level
    FROM subs GROUP BY session_id, attempt, player_name) a
  JOIN maxima m USING (player_name)
)
SELECT l.session_id, l.attempt, l.level, l.difficulty,
       count(a.first_level) AS used, z.pool_size - count(a.first_level) AS remaining
FROM levels l JOIN sizes z USING (difficulty, level)
LEFT JOIN asked a ON a.session_id = l.session_id AND a.attempt = l.attempt
                 AND a.first_level < l.level AND a.max_seasons >= z.min_seasons
GROUP BY l.session_id, l.attempt, l.level, l.difficulty, z.pool_size"""


REGRADE_MERGED_CLUBS_SQL = "WITH canonical AS (" + CLUB_CANONICAL_NAMES_SQL + "), " + ANSWER_KEY_CTES + """,
graded AS (
  SELECT s.submission_id, s.session_id, s.attempt, s.level, q.player_name AS issued_player, k.teams,
         list_sort(list_distinct(list_filter(coalesce(s.selection, []), lambda t: t IS NOT NULL))) AS selection
  FROM (SELECT DISTINCT * FROM answer_submissions) s
  JOIN (SELECT DISTINCT session_id, attempt, level, player_name FROM issued_questions) q USING (session_id, attempt, level)
  JOIN answer_key k ON k.player_name = q.player_name
), merged AS (
  SELECT *, coalesce((SELECT list_sort(list(DISTINCT coalesce(canonical_name, t))) FROM unnest(selection) u(t)
                      LEFT JOIN canonical ON team_name = t), []) AS merged_selection,
         coalesce((SELECT list_sort(list(DISTINCT coalesce(canonical_name, t))) FROM unnest(teams) u(t)
                   LEFT JOIN canonical ON team_name = t), []) AS merged_teams
  FROM graded
), verdicts AS (
  SELECT *, CASE WHEN len(selection) <> len(teams) THEN 'pending' WHEN selection = teams THEN 'correct' ELSE 'wrong' END AS verdict,
         CASE WHEN len(merged_selection) <> len(merged_teams) THEN 'pending'
              WHEN merged_selection = merged_teams THEN 'correct' ELSE 'wrong' END AS merged_verdict
  FROM merged
)
SELECT submission_id, session_id, attempt, level, issued_player, verdict, merged_verdict FROM verdicts WHERE verdict <> merged_verdict"""


def attempt_difficulty(sessions: DataFrame) -> DataFrame:
    """Difficulty of every (session, attempt); repeated session rows are identical."""
    return sessions.select("session_id", "attempt", "difficulty").distinct()


def _key(spark: SparkSession, data_dir: str, competition: str) -> DataFrame:
    return sheet.answer_key(tables.quiz_sheet(spark, data_dir), competition)


def graded_submissions(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Every distinct recorded submission graded against the competition's answer key."""
    return grading.grade(tables.submissions(spark, data_dir), _key(spark, data_dir, competition))


def counted_submissions(graded: DataFrame) -> DataFrame:
    """The counted submission of each (session, attempt, level), with its verdict and player."""
    return (graded.groupBy("session_id", "attempt", "level")
            .agg(F.max_by(F.struct("verdict", "player_name"), F.struct("ts", "submission_id")).alias("_r"))
            .select("session_id", "attempt", "level", "_r.verdict", "_r.player_name"))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.hint_ledger(progress.assign_attempts(tables.play_log(spark, data_dir)))


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def grade_submissions(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Grade every recorded selection with matched, wrong and missing clubs."""
    return graded_submissions(spark, data_dir, competition)


def issued_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player (``issued_player``) that each stored question was about."""
    return (tables.issued_questions(spark, data_dir).where(F.col("player_name").isNotNull())
            .groupBy("session_id", "attempt", "level").agg(F.min("player_name").alias("issued_player")))


def issued_question_grading(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Grade every submission against the player its question was about, whoever the submission names.

    ``other_player`` marks answers that were given for somebody else; case and
    outer spaces do not count.  Without a stored question the verdict is ``not_issued``.
    """
    key = ["session_id", "attempt", "level"]
    rows = (grading.distinct_submissions(tables.submissions(spark, data_dir)).withColumnRenamed("player_name", "answered_player")
            .join(issued_players(spark, data_dir), key, "left").withColumn("player_name", F.col("issued_player")))
    plain = lambda c: F.regexp_replace(F.lower(c), r"(?U)^\s+|\s+$", "")
    return (grading.grade_rows(rows, _key(spark, data_dir, competition))
            .withColumn("other_player", plain("issued_player") != plain("answered_player"))
            .withColumn("verdict", F.when(F.col("issued_player").isNull(), F.lit("not_issued")).otherwise(F.col("verdict")))
            .select("submission_id", *key, "ts", "issued_player", "answered_player", "other_player", "verdict", "matched",
                    "wrong_teams", "missing", "score"))


def regrade_merged_clubs(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Submissions whose verdict changes when all spellings of a club count as the same club.

    ``verdict`` is that of :func:`issued_question_grading`, ``merged_verdict`` the one with one name per club.
    """
    names = club_canonical_names(spark, data_dir)
    key = _key(spark, data_dir, competition).select("player_name", "teams")
    answers = (grading.merge_clubs(key, "teams", names).withColumnRenamed("teams", "_merged").join(key, "player_name")
               .withColumnRenamed("player_name", "issued_player"))
    rows = (grading.distinct_submissions(tables.submissions(spark, data_dir)).drop("player_name")
            .join(issued_players(spark, data_dir), ["session_id", "attempt", "level"])
            .select("submission_id", "session_id", "attempt", "level", "issued_player", normalised_selection("selection").alias("selection")))
    merged = grading.merge_clubs(rows.withColumn("_selection", F.col("selection")), "_selection", names)
    return (merged.join(answers, "issued_player")
            .select("submission_id", "session_id", "attempt", "level", "issued_player", verdict("selection", "teams").alias("verdict"),
                    verdict("_selection", "_merged").alias("merged_verdict"))
            .where("verdict <> merged_verdict"))


def answer_times_by_level(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Questions per difficulty and level, how many were answered, and the median seconds until the first answer."""
    key = ["session_id", "attempt", "level"]
    questions = tables.issued_questions(spark, data_dir).where(F.col("player_name").isNotNull()).distinct()
    answers = (issued_question_grading(spark, data_dir, competition).where(F.col("verdict").isin("correct", "wrong"))
               .groupBy(*key).agg(F.min("ts").alias("answered_at")))
    seconds = (ntz_micros("answered_at") - ntz_micros("issued_at")) / 1e6
    return (questions.join(attempt_difficulty(tables.sessions(spark, data_dir)), ["session_id", "attempt"], "left")
            .join(answers, key, "left").groupBy("difficulty", "level")
            .agg(F.count("*").alias("issued"), F.count("answered_at").alias("answered"),
                 _count_if(F.col("answered_at").isNull()).alias("unanswered"), F.median(seconds).alias("median_seconds")))


def apply_hints(spark: SparkSession, data_dir: str, seed: int = 0, competition: str = COMPETITION) -> DataFrame:
    """Serve every hint request and regrade the selection it produces."""
    served = grading.apply_hints(tables.hint_requests(spark, data_dir), _key(spark, data_dir, competition), seed)
    return served.select("request_id", "session_id", "granted", "revealed_team", "new_selection",
                         "hints_after", "verdict")


def attempt_progress(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Levels passed in an unbroken run and the status of every attempt."""
    return progress.attempt_progress(graded_submissions(spark, data_dir, competition))


def session_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct logged action with its attempt number and difficulty in force."""
    return (progress.assign_attempts(tables.play_log(spark, data_dir))
            .select("event_id", "session_id", "ts", "kind", "attempt", "difficulty"))


def hint_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged action: whether a hint was granted and the hints left in the attempt."""
    return _ledger(spark, data_dir).select("event_id", "session_id", "attempt", "difficulty",
                                           "granted", "hints_left")


def hint_usage_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hint requests, grants and refusals per difficulty in force."""
    hints = _ledger(spark, data_dir).where(F.col("kind") == "hint")
    nothing = F.col("n_missing").isNull() | (F.col("n_missing") <= 0)
    return (hints.groupBy("difficulty")
            .agg(F.count(F.lit(1)).alias("requests"),
                 _count_if(F.col("granted")).alias("granted"),
                 _count_if(~F.col("granted") & (F.col("n_missing") > 0)).alias("no_budget"),
                 _count_if(nothing).alias("nothing_missing"),
                 F.count_distinct(F.when(F.col("granted"), F.struct("session_id", "attempt")))
                 .alias("attempts_with_hint")))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per session: span, attempts, verdict events, replays, hints and final difficulty."""
    led = _ledger(spark, data_dir)
    return (led.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.max("attempt").cast("int").alias("attempts"),
                 _count_if(F.col("kind") == "correct").alias("correct"),
                 _count_if(F.col("kind") == "wrong").alias("wrong"),
                 _count_if(F.col("kind") == "replay").alias("replays"),
                 _count_if(F.col("granted")).alias("hints_granted"),
                 F.max_by("difficulty", F.struct("ts", "event_id")).alias("final_difficulty")))


def attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per attempt of the action log: span, events, correct answers, hints and how it ended.

    ``ended_by`` is ``wrong`` or ``replay`` when that is the attempt's last
    action, ``difficulty_change`` when a later attempt of the session began
    with a new difficulty, and ``open`` for a session's running attempt.
    """
    led = _ledger(spark, data_dir)
    order = F.struct("ts", "event_id")
    per_attempt = (led.groupBy("session_id", "attempt")
                   .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                        F.count(F.lit(1)).alias("events"),
                        _count_if(F.col("kind") == "correct").alias("correct"),
                        _count_if(F.col("granted")).alias("hints_granted"),
                        F.min_by("difficulty", order).alias("difficulty"),
                        F.max_by("kind", order).alias("_last_kind")))
    last = led.groupBy("session_id").agg(F.max("attempt").alias("_last_attempt"))
    ended = (F.when(F.col("_last_kind").isin("wrong", "replay"), F.col("_last_kind"))
             .when(F.col("attempt") < F.col("_last_attempt"), F.lit("difficulty_change"))
             .otherwise(F.lit("open")))
    return (per_attempt.join(last, "session_id")
            .select("session_id", "attempt", "first_ts", "last_ts", "events", "correct", "hints_granted",
                    "difficulty", ended.alias("ended_by")))


def level_pass_rates(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """How often each level of each difficulty is passed or failed."""
    latest = counted_submissions(graded_submissions(spark, data_dir, competition))
    diff = attempt_difficulty(tables.sessions(spark, data_dir)).where(F.col("difficulty").isNotNull())
    passed = _count_if(F.col("verdict") == "correct")
    failed = _count_if(F.col("verdict") == "wrong")
    out = (latest.join(diff, ["session_id", "attempt"])
           .groupBy("difficulty", "level")
           .agg(F.count(F.lit(1)).alias("reached"), passed.alias("passed"), failed.alias("failed")))
    decided = F.col("passed") + F.col("failed")
    return out.withColumn("pass_rate", F.when(decided > 0, F.col("passed") / decided))


def player_question_stats(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Per known player: times asked and how the counted answers went."""
    latest = counted_submissions(graded_submissions(spark, data_dir, competition)).where(F.col("verdict") != "unknown_player")
    return (latest.groupBy("player_name")
            .agg(F.count(F.lit(1)).alias("asked"),
                 _count_if(F.col("verdict") == "correct").alias("correct"),
                 _count_if(F.col("verdict") == "wrong").alias("wrong"),
                 _count_if(F.col("verdict") == "pending").alias("pending"))
            .withColumn("correct_rate", F.col("correct") / F.col("asked")))


def daily_activity(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Active sessions, submissions and verdicts per calendar day of ``ts``."""
    return daily_counts(graded_submissions(spark, data_dir, competition))


def daily_counts(graded: DataFrame) -> DataFrame:
    """Daily activity of graded distinct submissions (shared with the streaming job)."""
    v = F.col("verdict")
    return (graded.groupBy(F.to_date("ts").alias("activity_date"))
            .agg(F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("submission_id").alias("submissions"),
                 _count_if(v == "correct").alias("correct"), _count_if(v == "wrong").alias("wrong"),
                 _count_if(v == "pending").alias("pending"),
                 _count_if(v == "unknown_player").alias("unknown_player")))


def common_wrong_clubs(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """The three clubs users most often picked wrongly for each player."""
    wrong = graded_submissions(spark, data_dir, competition).where(F.col("verdict") == "wrong")
    counted = (wrong.select("player_name", F.explode("wrong_teams").alias("team_name"))
               .groupBy("player_name", "team_name").agg(F.count(F.lit(1)).alias("times")))
    order = Window.partitionBy("player_name").orderBy(F.col("times").desc(), "team_name")
    return (counted.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= 3)
            .select("player_name", "position", "team_name", "times"))


def feedback_text(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """The feedback a user sees for every graded submission."""
    return text.feedback_text(graded_submissions(spark, data_dir, competition))


def attempt_outcomes(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """How attempts end per difficulty: completed, failed or open, and levels reached."""
    prog = progress.attempt_progress(graded_submissions(spark, data_dir, competition))
    diff = attempt_difficulty(tables.sessions(spark, data_dir))
    s = F.col("status")
    return (prog.join(diff, ["session_id", "attempt"], "left")
            .groupBy("difficulty")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 _count_if(s == "completed").alias("completed"), _count_if(s == "failed").alias("failed"),
                 _count_if(s == "open").alias("still_open"),
                 F.avg("levels_passed").alias("mean_levels"),
                 F.max("levels_passed").cast("int").alias("max_levels")))


def hint_effectiveness(spark: SparkSession, data_dir: str, seed: int = 0,
                       competition: str = COMPETITION) -> DataFrame:
    """Verdicts after granted hints, per difficulty."""
    served = grading.apply_hints(tables.hint_requests(spark, data_dir), _key(spark, data_dir, competition), seed)
    diff = attempt_difficulty(tables.sessions(spark, data_dir))
    g, v = F.col("granted"), F.col("verdict")
    return (served.join(diff, ["session_id", "attempt"], "left")
            .groupBy("difficulty")
            .agg(F.count(F.lit(1)).alias("requests"), _count_if(g).alias("granted"),
                 _count_if(g & (v == "correct")).alias("then_correct"),
                 _count_if(g & (v == "wrong")).alias("then_wrong"),
                 _count_if(g & (v == "pending")).alias("then_pending"),
                 _count_if(~g).alias("refused")))


def submission_eligibility_audit(spark: SparkSession, data_dir: str,
                                 competition: str = COMPETITION) -> DataFrame:
    """Flag submissions whose player was not in the level's pool or was asked twice in an attempt.

    Eligibility compares the player's largest season count with the level's
    threshold, so the (difficulty, level, player) pool table is never built.
    """
    subs = tables.submissions(spark, data_dir).select("submission_id", "session_id", "attempt", "level", "player_name").distinct()
    diff = attempt_difficulty(tables.sessions(spark, data_dir))
    maxima = sheet.player_maxima(tables.quiz_sheet(spark, data_dir), competition)
    ladder = F.broadcast(level_ladder(spark))
    rows = (subs.join(diff, ["session_id", "attempt"], "left")
            .join(ladder, ["difficulty", "level"], "left")
            .join(maxima, "player_name", "left"))
    eligible = F.coalesce(F.col("difficulty").isin(*DIFFICULTIES) & (F.col("max_seasons") >= F.col("min_seasons")),
                          F.lit(False))
    levels = (subs.groupBy("session_id", "attempt", "player_name")
              .agg((F.count_distinct("level") > 1).alias("repeated_player")))
    return (rows.join(levels, ["session_id", "attempt", "player_name"])
            .select("submission_id", "session_id", "attempt", "level", "difficulty",
                    eligible.alias("eligible"), "repeated_player"))


def remaining_candidates(spark: SparkSession, data_dir: str, competition: str = COMPETITION) -> DataFrame:
    """Pool players still available at each level reached, after this attempt's earlier players.

    A player first asked at level ``f`` with largest count ``m`` is used from
    level ``max(f + 1, start + 1 - m)`` on (later level, and inside that
    level's pool).  A histogram of those start levels per attempt and a running
    sum over the attempt's levels give the used count without pairing every
    level with every player.
    """
    subs = grading.distinct_submissions(tables.submissions(spark, data_dir))
    starts = F.create_map(*[F.lit(x) for kv in LEVEL_ONE_THRESHOLD.items() for x in kv])
    diff = (attempt_difficulty(tables.sessions(spark, data_dir))
            .where(F.col("difficulty").isin(*DIFFICULTIES))
            .withColumn("_start", F.element_at(starts, F.col("difficulty"))))
    sheet_df = tables.quiz_sheet(spark, data_dir)
    sizes = F.broadcast(pools.pool_sizes(sheet_df, level_ladder(spark), competition)
                        .select("difficulty", "level", "pool_size"))
    levels = (subs.select("session_id", "attempt", "level").distinct()
              .join(diff, ["session_id", "attempt"]).join(sizes, ["difficulty", "level"])
              .select("session_id", "attempt", "level", "difficulty", "pool_size",
                      F.lit(0).cast("long").alias("_n"), F.lit(1).alias("_is_level")))
    first_use = F.greatest(F.col("first_level") + 1, F.col("_start") + 1 - F.col("max_seasons"))
    used_from = (subs.groupBy("session_id", "attempt", "player_name").agg(F.min("level").alias("first_level"))
                 .join(sheet.player_maxima(sheet_df, competition), "player_name")
                 .join(diff, ["session_id", "attempt"])
                 .groupBy("session_id", "attempt", first_use.alias("level"))
                 .agg(F.count(F.lit(1)).alias("_n"))
                 .select("session_id", "attempt", "level", F.lit(None).cast("string").alias("difficulty"),
                         F.lit(None).cast("long").alias("pool_size"), "_n", F.lit(0).alias("_is_level")))
    running = (Window.partitionBy("session_id", "attempt").orderBy("level", "_is_level")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (levels.unionByName(used_from)
            .withColumn("used", F.sum("_n").over(running))
            .where(F.col("_is_level") == 1)
            .select("session_id", "attempt", "level", "difficulty", F.col("used").cast("long").alias("used"),
                    (F.col("pool_size") - F.col("used")).cast("long").alias("remaining")))
