"""Structured Streaming jobs over the click log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.operators.history import CLICK_COLUMNS, with_normalised

STREAM_TOTAL_SCHEMA = (
    "query_normalised string, click_day timestamp, sku bigint, clicks bigint, rows bigint, batch_id bigint"
)


def stream_click_totals(
    spark, landing: str, state_dir: str, late_days: int = 41, slack_days: int = 7, files_per_trigger: int = 16
):
    """Run the streaming daily totals over ``landing`` until every file present has been read.

    ``landing`` receives click files as loads arrive (exact repeats of a row
    always in one file). Each micro-batch drops exact repeats and updates per
    (query, day, sku) clicks and row counts in the streaming state. The
    watermark on click_day trails the newest day seen by ``late_days`` (rows
    arrive up to 40 days after their day) plus ``slack_days``, the spread of
    arrival times the file order may mix within one trigger; state older than
    that is purged, so it stays bounded by the lateness window. Updated rows are appended to ``state_dir``/totals keyed
    by batch id, so a batch replayed after a restart overwrites its own rows;
    the stream checkpoint in ``state_dir``/checkpoint makes a restart resume
    where it stopped.
    """
    schema = "query string, query_normalised string, sku bigint, freq bigint, click_day timestamp, loaded_at timestamp"
    src = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    rows = with_normalised(src).filter(F.col("qn") != "")
    keyed = rows.withWatermark("click_day", f"{late_days + slack_days} days").dropDuplicatesWithinWatermark(CLICK_COLUMNS)
    totals = keyed.groupBy(F.col("qn").alias("query_normalised"), "click_day", "sku").agg(
        F.sum("freq").alias("clicks"), F.count("*").alias("rows")
    )
    out = os.path.join(state_dir, "totals")

    def merge(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    q = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return out


def streamed_daily_totals(spark, totals_path: str) -> DataFrame:
    """Final daily totals per query from the updates a stream wrote: the latest value per key wins."""
    t = spark.read.schema(STREAM_TOTAL_SCHEMA).parquet(totals_path)
    latest = t.groupBy("query_normalised", "click_day", "sku").agg(
        F.max_by(F.struct("clicks", "rows"), "batch_id").alias("v")
    )
    return latest.groupBy("query_normalised", "click_day").agg(
        F.sum("v.clicks").alias("clicks"),
        F.count(F.when(F.col("v.clicks") > 0, True)).alias("products"),
        F.sum("v.rows").alias("rows"),
    )
