"""Click history: from the raw click log to frequencies per normalised query and product."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from catalexis.functions.text import TOKEN_PATTERN, normalise
from catalexis.sources.records import note, noted

HISTORY_SCHEMA = "query_normalised string, sku bigint, freq bigint, days bigint, first_day timestamp, last_day timestamp"
CLICK_COLUMNS = ["query", "query_normalised", "sku", "freq", "click_day", "loaded_at"]


def with_normalised(clicks: DataFrame) -> DataFrame:
    """Raw click rows with ``qn``, the normalised query recomputed from ``query``."""
    return clicks.withColumn("qn", normalise("query"))


def aggregate_history(rows: DataFrame) -> DataFrame:
    """Per (query_normalised, sku): summed freq, distinct days, first and last day."""
    return rows.groupBy(F.col("qn").alias("query_normalised"), "sku").agg(
        F.sum("freq").alias("freq"),
        F.countDistinct("click_day").alias("days"),
        F.min("click_day").alias("first_day"),
        F.max("click_day").alias("last_day"),
    )


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """Each different click row once, with ``qn`` and ``copies``, the number of its repeats.

    Rows are shuffled once, by (normalised query, sku), which the history's own
    aggregation reuses; a query that carries a large share of all clicks still
    spreads over its skus.
    """
    rows = with_normalised(clicks).repartition("qn", "sku")
    return rows.groupBy(*CLICK_COLUMNS, "qn").agg(F.count("*").alias("copies"))


def click_history_clean(clicks: DataFrame) -> DataFrame:
    """Click frequencies per normalised query and sku, exact repeated rows counted once.

    Empty normalised queries are dropped; zero-frequency rows count in days.
    """
    # Only queries without a token are empty when normalised. To look for one is cheap;
    # a filter on the normalised query would normalise every query twice.
    return aggregate_history(distinct_clicks(clicks.filter(F.col("query").rlike(TOKEN_PATTERN))))


# ------------------------------------------------------------------ daily upsert
COMMIT = "cutoff timestamp, path string, whole boolean"


def click_changes(clicks: DataFrame) -> DataFrame:
    """Clicks summed per (query_normalised, sku), with the days they fell on."""
    return distinct_clicks(clicks).filter(F.col("qn") != "").groupBy(F.col("qn").alias("query_normalised"), "sku").agg(
        F.sum("freq").alias("freq"), F.collect_set("click_day").alias("click_days")
    )


def merge_changes(changes: DataFrame) -> DataFrame:
    """Change sets merged to one row per (query_normalised, sku); days in several sets count once."""
    return changes.groupBy("query_normalised", "sku").agg(
        F.sum("freq").alias("freq"), F.array_distinct(F.flatten(F.collect_list("click_days"))).alias("click_days")
    )


def _commits(spark: SparkSession, store: str) -> list[Row]:
    return sorted(noted(spark, os.path.join(store, "commits"), COMMIT), key=lambda c: c["cutoff"])


def _since_whole(commits: list[Row]) -> list[Row]:
    """The newest whole table and the change sets after it."""
    whole = [i for i, c in enumerate(commits) if c["whole"]]
    return commits[whole[-1]:] if whole else commits


def _stored_changes(spark: SparkSession, commits: list[Row]) -> DataFrame:
    return spark.read.parquet(*[c["path"] for c in _since_whole(commits)])


def upsert_clicks(clicks: DataFrame, store: str, cutoff: datetime, compact_every: int = 7) -> bool:
    """Merge the rows loaded after the last committed cut-off and up to ``cutoff`` into ``store``.

    Each cut-off writes its clicks, keyed by (query_normalised, sku), to a new
    folder and then commits it. Every ``compact_every`` cut-offs the whole
    merged history is written instead, so readers never merge more sets than
    that. A cut-off already committed is skipped, so a repeated run changes
    nothing; what a run stopped before its commit wrote is never read. Exact
    repeated rows share ``loaded_at`` and so fall in the same load, where they
    are counted once. Returns whether anything was merged.

    A new cut-off before the newest committed one is refused: its rows are in
    the store already.
    """
    spark = clicks.sparkSession
    done = _commits(spark, store)
    if cutoff in [c["cutoff"] for c in done]:
        return False
    window = F.col("loaded_at") <= F.lit(cutoff)
    if done:
        newest = done[-1]["cutoff"]
        if cutoff < newest:
            raise ValueError(f"cut-off {cutoff} comes before {newest}, up to which clicks are already merged")
        window = window & (F.col("loaded_at") > F.lit(newest))
    changes = click_changes(clicks.filter(window))
    whole = len(_since_whole(done)) >= compact_every
    if whole:
        changes = merge_changes(_stored_changes(spark, done).unionByName(changes))
    path = os.path.join(store, "clicks", uuid.uuid4().hex)
    changes.write.mode("errorifexists").parquet(path)
    note(spark, os.path.join(store, "commits"), COMMIT, cutoff, path, whole)
    return True


def stored_history(spark: SparkSession, store: str) -> DataFrame:
    """The click history as of the last committed cut-off."""
    done = _commits(spark, store)
    if not done:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return merge_changes(_stored_changes(spark, done)).select(
        "query_normalised", "sku", "freq", F.size("click_days").cast("bigint").alias("days"),
        F.array_min("click_days").alias("first_day"), F.array_max("click_days").alias("last_day"),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view ``query_clicks``: the cleaned history and the
# daily totals the streamed job must end with.
_NORMALISED_CLICKS_SQL = """SELECT DISTINCT query, query_normalised, sku, freq, click_day, loaded_at,
  array_to_string(regexp_extract_all(lower(query), '[\\p{L}\\p{M}\\p{N}]+'), ' ') AS qn
FROM query_clicks"""

CLICK_HISTORY_SQL = f"""WITH r AS ({_NORMALISED_CLICKS_SQL})
SELECT qn AS query_normalised, sku, sum(freq) AS freq, count(DISTINCT click_day) AS days,
       min(click_day) AS first_day, max(click_day) AS last_day
FROM r WHERE qn <> '' GROUP BY ALL"""

DAILY_CLICK_TOTALS_SQL = f"""WITH r AS ({_NORMALISED_CLICKS_SQL})
SELECT qn AS query_normalised, click_day, sum(freq) AS clicks,
       count(DISTINCT sku) FILTER (WHERE freq > 0) AS products, count(*) AS rows
FROM r WHERE qn <> '' GROUP BY ALL"""
