"""Approximate aggregates over the full feed: sketches instead of exact distinct sets.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna summary) keep a fixed-size state per group and merge
map-side, so their cost does not grow with group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .feed import season_counts

# Relative standard deviation of the distinct-count sketch (about 16k registers).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_players_per_season(feed: DataFrame) -> DataFrame:
    """Estimated distinct players per (competition, season) of non-qualifying rows."""
    return (feed.where(~F.col("is_qualifier") & F.col("season").isNotNull())
            .groupBy("competition_name", "season")
            .agg(F.approx_count_distinct("player_id", DISTINCT_RSD).cast("long").alias("approx_players")))


def approx_season_quantiles(feed: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of season counts per competition."""
    q = F.percentile_approx("number_of_seasons", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (season_counts(feed).groupBy("competition_name")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("players"))
            .select("competition_name", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"),
                    "players"))


def heavy_hitter_clubs(feed: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Clubs holding at least ``min_share`` of all rows with a club.

    Clubs are few, so per-club counts combine map-side to one row per club
    and task; the total is the sum of those counts, taken as a scalar
    subquery over the same aggregate.  Counts are exact.
    """
    counts = (feed.where(F.col("team_name").isNotNull())
              .groupBy("team_name").agg(F.count(F.lit(1)).alias("approx_rows")))
    total = counts.select(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(float(min_share)) * total)


def feed_latency_quantiles(feed: DataFrame) -> DataFrame:
    """Percentiles of hours from game-day midnight to load time, per competition."""
    lag = (F.timestamp_diff("MICROSECOND", F.col("game_date").cast("timestamp_ntz"), F.col("loaded_at"))
           / F.lit(3.6e9))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (feed.where(F.col("game_date").isNotNull()).withColumn("lag", lag.cast("double"))
            .groupBy("competition_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"), F.max("lag").alias("max_hours"))
            .select("competition_name", "n_rows", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p95_hours"), F.col("_q")[2].alias("p99_hours"), "max_hours"))
