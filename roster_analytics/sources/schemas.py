"""Declared schemas of the stored tables.

Readers pass these to ``spark.read.schema`` so a file whose types disagree
fails at scan time instead of being silently re-typed.
"""

from pyspark.sql import types as T

# Raw appearance feed: one row per delivery of one appearance.
MATCH_APPEARANCES = T.StructType([
    T.StructField("appearance_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("raw_name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("is_qualifier", T.BooleanType()),
    T.StructField("minutes", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Published quiz sheet: the five columns the quiz reads.
QUIZ_APPEARANCES = T.StructType([
    T.StructField("player_name", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("number_of_seasons", T.IntegerType()),
])

QUIZ_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("difficulty", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

ANSWER_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("selection", T.ArrayType(T.StringType())),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

HINT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("selection", T.ArrayType(T.StringType())),
    T.StructField("hints_left", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
])

PLAY_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("difficulty", T.StringType()),
    T.StructField("n_missing", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

ISSUED_QUESTIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("issued_at", T.TimestampNTZType()),
])

QUIZ_PLAYERS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("raw_name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("player_name", T.StringType()),
])

SCHEMAS = {
    "match_appearances": MATCH_APPEARANCES,
    "quiz_appearances": QUIZ_APPEARANCES,
    "quiz_sessions": QUIZ_SESSIONS,
    "answer_submissions": ANSWER_SUBMISSIONS,
    "hint_requests": HINT_REQUESTS,
    "play_log": PLAY_LOG,
    "issued_questions": ISSUED_QUESTIONS,
    "quiz_players": QUIZ_PLAYERS,
}
