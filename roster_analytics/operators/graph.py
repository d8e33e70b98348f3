"""Graph jobs over clubs and players, as iterated DataFrame joins.

No job ever pairs the members of a group: club links go through the
bipartite (player, club) table, and teammate steps go through
(club, season) groups, so each iteration costs a join with that table,
whatever the group sizes.  Iterations run on the driver as a loop of lazy
plans; every few iterations the state is written with ``checkpoint()`` to
the shared checkpoint folder, which cuts the lineage and lets a lost executor
recompute from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def club_components(feed: DataFrame) -> DataFrame:
    """Connected components of clubs linked by a shared player, labelled by their smallest club.

    Each round sends every club's label to its players and back (minimum
    wins), then jumps labels to their label's label, which halves the
    distance to the component's smallest club.  Rounds stop when no label
    changes.
    """
    spark = feed.sparkSession
    ensure_checkpoint_dir(spark)
    edges = (feed.where(~F.col("is_qualifier") & F.col("team_name").isNotNull())
             .select("player_id", "team_name").distinct().checkpoint())
    labels = edges.select("team_name").distinct().withColumn("label", F.col("team_name")).checkpoint()
    while True:
        player_min = (edges.join(labels, "team_name").groupBy("player_id").agg(F.min("label").alias("label")))
        club_min = (edges.join(player_min, "player_id").groupBy("team_name").agg(F.min("label").alias("hop")))
        stepped = (labels.join(club_min, "team_name", "left")
                   .select("team_name", F.least("label", F.coalesce("hop", "label")).alias("label")))
        jumped = (stepped.alias("c").join(stepped.alias("l"), F.col("c.label") == F.col("l.team_name"), "left")
                  .select(F.col("c.team_name").alias("team_name"),
                          F.least(F.col("c.label"), F.coalesce(F.col("l.label"), F.col("c.label"))).alias("label"))
                  .checkpoint())
        changed = (jumped.alias("n").join(labels.alias("o"), "team_name")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("team_name", F.col("label").alias("component"), "size")


def player_separation(feed: DataFrame, source: int | None = None) -> DataFrame:
    """Teammate steps from ``source`` (the smallest id by default) to every reachable player (breadth-first search).

    Teammates share a (club, season).  Each round expands the newest
    frontier into the groups it belongs to that were not expanded before, and
    from those groups to players not yet reached, so every group and every
    player is expanded once.
    """
    spark = feed.sparkSession
    ensure_checkpoint_dir(spark)
    member = (feed.where(~F.col("is_qualifier") & F.col("team_name").isNotNull() & F.col("season").isNotNull())
              .select("player_id", "team_name", "season").distinct().checkpoint())
    if source is None:
        source = member.agg(F.min("player_id")).first()[0]
        if source is None:
            return spark.createDataFrame([], "player_id long, hops int")
    reached = (member.where(F.col("player_id") == F.lit(int(source))).select("player_id").distinct()
               .withColumn("hops", F.lit(0)).checkpoint())
    frontier = reached
    groups_seen = member.limit(0).select("team_name", "season")
    hops = 0
    while True:
        groups = (member.join(frontier.select("player_id"), "player_id").select("team_name", "season").distinct()
                  .join(groups_seen, ["team_name", "season"], "left_anti").checkpoint())
        if groups.limit(1).count() == 0:
            break
        hops += 1
        groups_seen = groups_seen.unionByName(groups).checkpoint()
        frontier = (member.join(groups, ["team_name", "season"]).select("player_id").distinct()
                    .join(reached.select("player_id"), "player_id", "left_anti")
                    .withColumn("hops", F.lit(hops)).checkpoint())
        if frontier.limit(1).count() == 0:
            break
        reached = reached.unionByName(frontier).checkpoint()
    return reached.select("player_id", F.col("hops").cast("int"))


def walk_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3,
              steps_per_check: int = 5) -> DataFrame:
    """Stationary distribution of a damped random walk over weighted edges (PageRank).

    ``nodes`` has ``team_name``; ``edges`` has ``from_team, to_team, weight``.
    With probability ``damping`` the walk follows an outgoing edge in
    proportion to its weight, otherwise (and always from a node without
    outgoing edges) it jumps to a uniformly chosen node.

    The ranks are proportional to the solution ``y`` of ``y = 1 + damping * P^T y``
    (``P`` the row-normalised move matrix; nodes without moves have empty
    rows), normalised to sum 1.  The Jacobi steps ``y <- 1 + damping * P^T y``
    need no global sum, so ``steps_per_check`` of them run as one plan between
    checkpoints.  Starting from ``y = 1`` the steps only increase ``y`` and
    each step shrinks the total change by ``damping``, so a block of ``k`` steps
    shrinks it by ``s = damping ** k``.  After a block whose total change is ``c``
    every ``y`` is within ``c * s / (1 - s)`` of the solution; as ``y >= 1`` the
    ranks' relative error is at most twice that.  Iteration stops once this bound
    is below ``tolerance``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    out = edges.groupBy("from_team").agg(F.sum("weight").alias("_out"))
    moves = (edges.join(out, "from_team")
             .select("from_team", "to_team", (F.col("weight") / F.col("_out")).alias("_p")).checkpoint())
    nodes = nodes.select("team_name").distinct().checkpoint()
    y = nodes.select("team_name", F.lit(1.0).alias("y")).checkpoint()
    shrink = damping ** steps_per_check
    while True:
        x = y
        for _ in range(steps_per_check):
            flow = (moves.join(x.select(F.col("team_name").alias("from_team"), "y"), "from_team")
                    .groupBy(F.col("to_team").alias("team_name")).agg(F.sum(F.col("y") * F.col("_p")).alias("_in")))
            x = (nodes.join(flow, "team_name", "left")
                 .select("team_name", (F.lit(1.0) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("y")))
        x = x.checkpoint()
        change = (x.alias("n").join(y.alias("o"), "team_name")
                  .agg(F.sum(F.abs(F.col("n.y") - F.col("o.y")))).first()[0])
        y = x
        if 2 * change * shrink / (1 - shrink) < tolerance:
            break
    total = y.select(F.sum("y")).scalar()
    return y.select("team_name", (F.col("y") / total).alias("walk_rank"))
