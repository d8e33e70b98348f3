"""Streaming reads of stored tables with their declared schemas.

A table is either a folder of Parquet files (new files are picked up as they
land) or a single Parquet file; a single file is streamed from its folder with
``pathGlobFilter`` because a file stream source needs a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SCHEMAS
from ..sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table in arrival (modification time) order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
