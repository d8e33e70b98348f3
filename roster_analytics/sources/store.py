"""Stored tables with atomic replacement, build times and keyed merges.

Each table lives in ``<root>/<name>/`` as a series of Parquet versions named
``v=<build time in epoch microseconds>-<random suffix>``.  A writer always
creates a new version; Spark's committer writes ``_SUCCESS`` only after every
file is in place, and readers open the newest version that has it.  Readers
therefore see the old or the new table, never a partial one, and a failed
write leaves the previous version readable.  The folder name records when the
version was built.

``merge`` upserts rows by key and writes nothing but those rows: reading a
merged table picks, per key, the row with the greatest order value and, where
these are equal, the one merged last.  Merging the same batch twice, or older
rows after newer ones, changes nothing.  ``compact`` joins what many merges
have left into one version.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="
# Ends of the names of versions that hold one merge, or all merges up to then.
PART, WHOLE = "-part", "-whole"
# Rows are counted in so many groups of keys; a group with more rows than CROWDED has a key with very many.
KEY_GROUPS, CROWDED = 100_000, 1_000_000


def _now_micros() -> int:
    return time.time_ns() // 1000


def combine_per_key(df: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``combine``, which aggregates the rows of each key, applied to all of ``df``.

    Rows are sent to their key's task as they are.  Combining them before that
    would sort and spill whole input splits, for nothing where most keys have a
    few rows; it is done only for keys with so many rows that one task should
    not get them all.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))
    crowded = F.broadcast(df.groupBy(group.alias("_group")).count().where(F.col("count") > CROWDED).select("_group"))
    rest = df.join(crowded, group == F.col("_group"), "left_anti").repartition(*keys)
    return combine(rest).union(combine(df.join(crowded, group == F.col("_group"), "left_semi")))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (ties must be identical rows)."""
    rest = [c for c in df.columns if c not in keys]
    return combine_per_key(df, keys, lambda rows: (
        rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])))


class TableStore:
    """Versioned Parquet tables below one folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _fs(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        folder = self._path(name)
        fs = self._fs(folder)
        if not fs.exists(folder):
            return []
        found = []
        for status in fs.listStatus(folder):
            entry = status.getPath().getName()
            if status.isDirectory() and entry.startswith(VERSION_PREFIX):
                if fs.exists(self._path(name, entry, "_SUCCESS")):
                    found.append(entry)
        return sorted(found)

    def read(self, name: str) -> DataFrame | None:
        """The newest state of a table, or ``None`` when it was never written."""
        merged = self._merged(name)
        if merged is not None:
            return merged.select("row.*")
        found = self.versions(name)
        return self.spark.read.parquet(f"{self.root}/{name}/{found[-1]}") if found else None

    def _merged(self, name: str) -> DataFrame | None:
        """Latest row per key (``key``, ``rank``, ``row``) of a merged table; ``None`` for other tables."""
        parts, base = [], None
        for version in reversed(self.versions(name)):
            if not version.endswith((PART, WHOLE)):
                base = version
                break
            parts.append(f"{self.root}/{name}/{version}")
            if version.endswith(WHOLE):
                break
        if not parts:
            return None
        rows = self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*parts)
        # The merges tell which columns are the key, the order and the row; the first two are columns of the row as well.
        key, rank, row = (rows.schema[field].dataType.names for field in ("key", "rank", "row"))
        plain = {c: f"_{k}" for k, c in enumerate(row)}
        rows = rows.select(*[F.col("row")[c].alias(plain[c]) for c in row], "v")
        if base:
            stored = self.spark.read.parquet(f"{self.root}/{name}/{base}")
            rows = rows.union(stored.select(*row, F.lit(base[len(VERSION_PREFIX):])))
        ordered = set(rank) <= set(row)
        latest = latest_per_key(rows, [plain[c] for c in key], [*[plain[c] for c in rank if ordered], "v"])

        def packed(columns: list[str]) -> Column:
            return F.struct(*[F.col(plain[c]).alias(c) for c in columns])
        return latest.select(packed(key).alias("key"), (packed(rank) if ordered else F.struct(F.lit(0).alias("none"))).alias("rank"),
                             packed(row).alias("row"))

    def built_at(self, name: str) -> dt.datetime | None:
        """Build time of the newest complete version (UTC, without zone)."""
        found = self.versions(name)
        if not found:
            return None
        micros = int(found[-1][len(VERSION_PREFIX):].split("-")[0])
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)

    def _new_version(self, name: str, suffix: str = "") -> str:
        return f"{self.root}/{name}/{VERSION_PREFIX}{_now_micros():016d}-{uuid.uuid4().hex[:8]}{suffix}"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Store ``df`` as a new version and return a reader of that version."""
        return self.spark.read.parquet(self.stage(name, df, partition_by))

    def stage(self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None) -> str:
        """Store ``df`` as a new version and return its path."""
        path = self._new_version(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def switch(self, name: str, paths: dict[str, str]) -> dict[str, DataFrame]:
        """Publish staged tables together under ``name``; until this ends, readers see those published before."""
        self.write(name, self.spark.createDataFrame(list(paths.items()), "table_name string, path string"))
        return self.published(name)

    def published(self, name: str) -> dict[str, DataFrame]:
        """The tables last published together under ``name``; none before the first time."""
        listed = self.read(name)
        return {r.table_name: self.spark.read.parquet(r.path) for r in listed.collect()} if listed else {}

    def merge(self, name: str, updates: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
        """Upsert ``updates`` by ``keys`` and return the table.

        Per key the greatest ``order`` wins, among equals the latest merge;
        without ``order`` a merge always replaces the rows of its keys.
        """
        rank = F.struct(*order) if order else F.struct(F.lit(0).alias("none"))
        (updates.select(F.struct(*keys).alias("key"), rank.alias("rank"), F.struct(*updates.columns).alias("row"))
         .write.mode("errorifexists").parquet(self._new_version(name, PART)))
        return self.read(name)

    def compact(self, name: str) -> None:
        """Write the current rows of a merged table as one version; later reads start there.

        It is named after the last version that it holds, so a merge that ends in the meantime still follows it.
        """
        merged, last = self._merged(name), (self.versions(name) or [""])[-1]
        if merged is not None and not last.endswith(WHOLE):
            merged.write.mode("errorifexists").parquet(f"{self.root}/{name}/{last}{WHOLE}")

    def _complete_attempts(self, name: str, batch: str) -> list[str]:
        folder = self._path(name, batch)
        fs = self._fs(folder)
        if not fs.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)
                      if s.isDirectory() and fs.exists(self._path(name, batch, s.getPath().getName(), "_SUCCESS")))

    def write_batch(self, name: str, df: DataFrame, batch_id: int,
                    partition_by: Sequence[str] | None = None) -> bool:
        """Store batch ``batch_id`` of an append-only log once.

        Each write goes to a new ``write_id=`` folder; a batch that already has
        a complete attempt is not written again (returns ``False``), so a
        replayed batch changes nothing and nothing is ever deleted.
        """
        batch = f"batch_id={int(batch_id)}"
        if self._complete_attempts(name, batch):
            return False
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{batch}/write_id={uuid.uuid4().hex}")
        return True

    def read_batches(self, name: str) -> DataFrame | None:
        """All stored batches of an append-only log: one complete attempt per batch."""
        folder = self._path(name)
        fs = self._fs(folder)
        if not fs.exists(folder):
            return None
        paths = []
        for status in fs.listStatus(folder):
            batch = status.getPath().getName()
            if status.isDirectory() and batch.startswith("batch_id="):
                done = self._complete_attempts(name, batch)
                if done:
                    paths.append(f"{self.root}/{name}/{batch}/{done[0]}")
        if not paths:
            return None
        return (self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths)
                .drop("batch_id", "write_id"))
