"""Readers for the stored tables of a data folder.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Every reader applies the declared schema, so column
pruning and filter pushdown reach the Parquet scan and a type mismatch fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def check_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a stored table lacks a declared column or has it with another type."""
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, name)).schema}
    wrong = [f.name for f in SCHEMAS[name] if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"table {name}: missing or of another type than declared: {', '.join(wrong)}")


def quiz_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quiz_appearances")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_appearances")


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quiz_sessions")


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "answer_submissions")


def hint_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hint_requests")


def quiz_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quiz_players")


def issued_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issued_questions")


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_log")
