"""Ordering operators that never pull a whole table into one task.

``with_position`` numbers rows in a global order.  A window without
``partitionBy`` would move every row into one partition; instead the rows are
range-partitioned, sorted within partitions and checkpointed, and each row's
position is its partition's offset plus its index inside the partition.  Only
one count per partition crosses to the broadcast side.

``top_k_per_group`` keeps the first ``k`` rows of each group.  Groups may be
hot (one key may hold a large share of the rows), so the first pass ranks
within ``(group, salt)`` sub-groups spread over many tasks, and the second pass
ranks the at most ``k * salt_buckets`` survivors of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position (``bigint``) of every row in the total order ``order``.

    ``order`` must be a total order over the rows (no two rows equal in it);
    callers pass a unique key as the last column.  The sorted rows are written
    with ``checkpoint()`` so that the per-partition counts and the row indexes
    come from the same materialised partitions, even after an executor loss.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = _as_cols(order)
    # Without an explicit count, adaptive execution sizes the range partitions
    # from the data (small inputs are not spread over hundreds of tasks).
    ranged = (df.repartitionByRange(num_partitions, *order_cols) if num_partitions
              else df.repartitionByRange(*order_cols))
    ranged = ranged.sortWithinPartitions(*order_cols).checkpoint(eager=True)
    pid = F.spark_partition_id()
    local = (ranged
             .withColumn("_pid", pid)
             .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offset table is bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_idx") + 1)
            .drop("_pid", "_idx", "_off"))


def with_place(df: DataFrame, keys: Sequence[str], order: Sequence[str], unique: Sequence[str], name: str = "place") -> DataFrame:
    """Add each row's place in its group of ``keys``: 1 plus the number of rows before it in ``order``.

    Rows equal in ``order`` share a place.  ``keys`` and ``order`` hold no nulls; ``unique`` tells rows of a group
    apart.  A group may hold most of the table: places come from global positions, not from a window over the group.
    """
    placed = with_position(df, [*keys, *order, *unique], "_at")
    equals = placed.groupBy(*keys, *order).agg(F.min("_at").alias("_first"))
    groups = equals.groupBy(*keys).agg(F.min("_first").alias("_start"))
    return (placed.join(equals.join(groups, list(keys)), [*keys, *order])
            .select(*df.columns, (F.col("_first") - F.col("_start") + 1).alias(name)))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int,
                    name: str = "position", salt_buckets: int = 64,
                    salt: Column | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group of ``keys`` in ``order``.

    ``order`` must be a total order within each group.  ``salt`` spreads one
    group over ``salt_buckets`` sub-groups for the first pass; it defaults to a
    hash of the whole row.
    """
    order_cols = _as_cols(order)
    salt = salt if salt is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order_cols)
    survivors = (salted.withColumn("_r", F.row_number().over(first))
                 .where(F.col("_r") <= k).drop("_r", "_salt"))
    second = Window.partitionBy(*keys).orderBy(*order_cols)
    return (survivors.withColumn(name, F.row_number().over(second))
            .where(F.col(name) <= k))
