"""Store visibility, global positions and salted top-k against plain computations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from roster_analytics.operators.ordering import top_k_per_group, with_position
from roster_analytics.sources.store import TableStore


def test_incomplete_versions_are_invisible(spark):
    root = tempfile.mkdtemp(prefix="visible-")
    store = TableStore(spark, root)
    store.write("t", spark.range(3))
    # A version folder without the commit marker, as a failed writer leaves it.
    os.makedirs(f"{root}/t/v=9999999999999999-deadbeef")
    assert store.read("t").count() == 3
    assert len(store.versions("t")) == 1


def test_positions_on_empty_and_large_inputs(spark):
    empty = spark.range(0).withColumnRenamed("id", "k")
    assert with_position(empty, ["k"]).count() == 0
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = with_position(df.repartition(13), [F.col("k").desc()], num_partitions=6)
    rows = got.collect()
    assert sorted(r.position for r in rows) == list(range(1, 5001))
    assert all(r.position == 5000 - r.k for r in rows)


def test_salted_top_k_equals_plain_window(spark):
    # One hot group holding most rows, several small ones.
    df = spark.range(20000).select(F.when(F.col("id") < 15000, F.lit(0)).otherwise(F.col("id") % 7).alias("g"),
                                   F.xxhash64("id").alias("v"), F.col("id"))
    got = top_k_per_group(df, ["g"], [F.col("v"), F.col("id")], 25, salt_buckets=16)
    plain = (df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
             .where(F.col("position") <= 25))
    cols = ["g", "id", "position"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
