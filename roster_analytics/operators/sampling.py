"""Reproducible random draws over whole tables.

Randomness comes from a seeded hash of the values involved, never from
``rand()``, so a draw does not depend on partitioning, row order or task
retries.

Issuing questions draws ten different players per attempt, each uniformly
from what is left of its level's pool.  Thresholds fall level by level, so
each pool contains the previous one.  Numbering the eligible players by
largest season count (descending) makes every pool a prefix ``1..N`` of the
numbering, and the ``r``-th unused position of a prefix is found by walking the
attempt's earlier picks in ascending order.  The fold over levels runs inside
one row per attempt (``aggregate`` over the level sequence), and the picked
positions are joined to the numbered players, who carry their answers along: one
scan of the sheet and one join, with no session x player product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import COMPETITION
from ..functions.columns import draw_hash
from ..functions.ladder import DIFFICULTIES
from .ordering import top_k_per_group, with_position
from .pools import pool_sizes_of
from .sheet import in_competition, player_aggregates


def numbered_players(df: DataFrame, competition: str = COMPETITION) -> DataFrame:
    """Eligible players with their answers, numbered 1..N by largest season count descending, then name.

    Their order is stored once, so the pools of all levels can be read off the same table.
    """
    rows = in_competition(df, competition).where(F.col("player_name").isNotNull())
    players = (player_aggregates(rows, ["player_name"]).where(F.col("max_seasons").isNotNull())
               .select("player_name", "max_seasons", "teams", "n_teams", "number_of_seasons"))
    return with_position(players, [F.col("max_seasons").desc(), F.col("player_name")])


def pools_by_difficulty(sizes: DataFrame) -> DataFrame:
    """One row per difficulty with the thresholds (``_seasons``) and pool sizes (``_sizes``) of levels 1..n as arrays."""
    ordered = F.array_sort(F.collect_list(F.struct("level", "min_seasons", "pool_size")))
    return (sizes.groupBy("difficulty").agg(ordered.alias("_levels"))
            .select("difficulty", F.col("_levels.min_seasons").alias("_seasons"), F.col("_levels.pool_size").alias("_sizes")))


def _next_free(used: Column, r: Column) -> Column:
    """The r-th (0-based) position not in ``used``."""
    return F.aggregate(F.array_sort(used), r, lambda acc, u: F.when(u <= acc, acc + 1).otherwise(acc))


def draw_positions(attempts: DataFrame, seed: int, levels: int) -> DataFrame:
    """Add ``_picks``: the 0-based position drawn at each level, null once a pool runs dry."""
    def step(acc, lvl):
        n = F.element_at(F.col("_sizes"), lvl)
        rem = n - (lvl - 1).cast("long")
        live = ~acc["done"] & F.coalesce(rem > 0, F.lit(False))
        r = F.pmod(draw_hash(F.lit(int(seed)), F.col("session_id"), F.col("attempt"), lvl), F.greatest(rem, F.lit(1)))
        pick = F.when(live, _next_free(acc["used"], r))
        return F.struct(
            F.when(live, F.concat(acc["used"], F.array(pick))).otherwise(acc["used"]).alias("used"),
            F.concat(acc["picks"], F.array(pick)).alias("picks"),
            (~live).alias("done"))
    start = F.struct(F.array().cast("array<long>").alias("used"), F.array().cast("array<long>").alias("picks"),
                     F.lit(False).alias("done"))
    return attempts.withColumn("_picks", F.aggregate(F.sequence(F.lit(1), F.lit(levels)), start, step)["picks"])


def draw_questions(sessions: DataFrame, players: DataFrame, ladder: DataFrame, seed: int, levels: int) -> DataFrame:
    """Ten (``levels``) different players per quiz attempt, with their answers.

    ``sessions`` has ``session_id, attempt, difficulty``; ``players`` comes from
    :func:`numbered_players`; ``ladder`` holds the thresholds, which must not
    rise from one level to the next.
    """
    attempts = (sessions.select("session_id", "attempt", "difficulty").distinct()
                .where(F.col("difficulty").isin(*DIFFICULTIES))
                .join(F.broadcast(pools_by_difficulty(pool_sizes_of(players, ladder))), "difficulty"))
    drawn = (draw_positions(attempts, seed, levels)
             .select("session_id", "attempt", "difficulty", F.posexplode(F.arrays_zip("_picks", "_seasons")).alias("_i", "_draw"))
             .select("session_id", "attempt", "difficulty", (F.col("_i") + 1).cast("int").alias("level"),
                     F.col("_draw._seasons").alias("min_seasons"), (F.col("_draw._picks") + 1).alias("position")))
    return (drawn.join(players, "position", "left")
            .select("session_id", "attempt", "difficulty", "level", "min_seasons", "player_name", "teams", "n_teams",
                    "number_of_seasons"))


def exclude_used(candidates: DataFrame, used: DataFrame) -> DataFrame:
    """Drop candidates already drawn in the same attempt (players may repeat across attempts)."""
    keys = ["session_id", "attempt", "player_name"]
    return candidates.join(used.select(*keys).distinct(), keys, "left_anti")


def draw_player(candidates: DataFrame, keys: Sequence[str], seed: int, salt: Sequence[Column] = ()) -> DataFrame:
    """One uniformly drawn ``player_name`` per group of ``keys`` (smallest seeded hash).

    ``min_by`` combines map-side, so a huge group costs one candidate per task.
    """
    h = draw_hash(F.lit(int(seed)), *salt, *[F.col(k) for k in keys], F.col("player_name"))
    return candidates.groupBy(*keys).agg(F.min_by("player_name", h).alias("player_name"))


def sample_per_group(df: DataFrame, group: str, k: int, seed: int, id_col: str) -> DataFrame:
    """``min(k, group size)`` rows per group, every subset of that size equally likely.

    The rows with the ``k`` smallest seeded hashes of ``id_col`` are kept; the
    first pass ranks within salted sub-groups, so a group holding most rows
    is spread over many tasks.
    """
    h = draw_hash(F.lit(int(seed)), F.col(id_col))
    return top_k_per_group(df.withColumn("_h", h), [group], [F.col("_h"), F.col(id_col)], k,
                           name="_rank", salt=F.col("_h")).drop("_h", "_rank")
