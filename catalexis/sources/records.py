"""Small records beside stored tables: which folders hold finished work.

A job writes a table to a new folder and then notes that folder. Whoever reads
looks at the notes alone, so what a stopped job left behind is never taken for
a finished table, and a restarted job never writes into an old folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


def note(spark: SparkSession, path: str, schema: str, *values) -> None:
    """Add one record to those kept at ``path``."""
    spark.createDataFrame([values], schema).coalesce(1).write.mode("append").parquet(path)


def noted(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All records kept at ``path``, none if nothing was noted yet."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
