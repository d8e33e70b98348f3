"""Reading appearances from files or a database, and running bound SQL.

A JDBC read is split into ``num_partitions`` range queries over a numeric
column, so a large table is fetched by many tasks in parallel; filters and
column selections on the result are pushed into those queries.  Credentials
come from configuration (the session's ``spark.roster.jdbc.user`` and
``spark.roster.jdbc.password`` or explicit options), never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.sheet import conform_appearances


def read_appearances(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                     columns: dict | None = None, **options) -> DataFrame:
    """Read an appearance table and project it onto the five quiz-sheet columns.

    ``fmt`` is any batch source (``parquet``, ``orc``, ``jdbc``...).  For JDBC
    pass ``url`` and ``dbtable`` (or ``query``); ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` split the read.
    ``columns`` maps sheet column names to source names.
    """
    reader = spark.read.format(fmt)
    if fmt == "jdbc":
        conf = spark.conf
        for key in ("user", "password"):
            value = options.get(key) or conf.get(f"spark.roster.jdbc.{key}", None)
            if value:
                options[key] = value
        options.setdefault("fetchsize", "10000")
    reader = reader.options(**{k: str(v) for k, v in options.items()})
    df = reader.load(path) if path else reader.load()
    return conform_appearances(df, columns)


def run_query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL with named parameters (``:name``) bound as values, never spliced into the text."""
    return spark.sql(sql, args=params)
