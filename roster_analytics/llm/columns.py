"""Helpers shared by the corpus operators: table reader and per-batch column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cut_batch(batch: pa.RecordBatch, source: str, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes in the source column; a longer value is a part of its own."""
    ends = np.cumsum(pc.binary_length(batch.column(source)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def add_columns(df: DataFrame, source: str, fields: list[T.StructField],
                make: Callable[[], Callable[[pa.Array], list[pa.Array]]], size: int | None = None) -> DataFrame:
    """``df`` with columns computed from ``source`` one Arrow batch at a time.

    ``make`` runs once per task and returns the function that turns the source
    column of a batch into one array per field.  An existing column with the
    name of a field is replaced.  With ``size``, parts of the batch with about
    so many bytes in the source column are computed and passed on one by one,
    so that no more than that is held at a time.
    """
    added = {f.name for f in fields}
    kept = [c for c in df.columns if c not in added or c == source]
    schema = T.StructType([f for f in df.schema if f.name not in added] + fields)
    final = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in (part for whole in batches for part in (cut_batch(whole, source, size) if size else [whole])):
            columns = dict(zip(batch.schema.names, batch.columns))
            columns.update(zip((f.name for f in fields), compute(columns[source])))
            yield pa.RecordBatch.from_arrays([columns[c] for c in final], names=final)

    return df.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)
