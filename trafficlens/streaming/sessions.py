"""Gap-based activity windows from the event stream, whatever order its files arrive in.

Each micro-batch adds what it alone knows: the windows its new events form per client. These pieces
are the state. Reading the result merges pieces that lie within the gap of each other, so an event that
arrives between two windows joins them and no watermark has to give up on late files. Ids of seen events
are kept by day to drop re-deliveries. Both tables are partitioned by batch, and a batch that runs
again after a failure replaces its own rows. A batch takes all files that have arrived, so a backlog
looks up and writes each day once, not once per file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators.sessionize import activity_windows
from trafficlens.streaming.common import not_late, path_exists, read_stream, run_available

GAP_SECONDS = 1800
COLUMNS = ["property_id", "user_pseudo_id", "window_start", "window_end", "events", "page_views"]
PIECES = ("property_id string, user_pseudo_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
          "events bigint, page_views bigint, batch bigint")
SEEN = "event_id bigint, batch bigint, day string"


class WindowPieces:
    """``foreachBatch`` sink: appends the windows of a batch's new events to the state in ``work_dir``."""

    def __init__(self, work_dir: str):
        self.seen, self.pieces = os.path.join(work_dir, "seen"), os.path.join(work_dir, "pieces")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["event_id"]).withColumn("day", F.date_format("event_ts", "yyyy-MM-dd"))
        if path_exists(spark, self.seen):
            days = [r[0] for r in fresh.select("day").distinct().collect()]  # the days of one micro-batch
            seen = spark.read.schema(SEEN).parquet(self.seen).where(F.col("day").isin(days) & (F.col("batch") != batch_id))
            fresh = fresh.join(seen.select("event_id"), "event_id", "left_anti")
        fresh = fresh.withColumn("batch", F.lit(batch_id).cast("long")).persist()
        try:
            for rows, path, parts in ((activity_windows(fresh, GAP_SECONDS).withColumn("batch", F.lit(batch_id).cast("long")),
                                       self.pieces, ["batch"]),
                                      (fresh.select("event_id", "batch", "day").hint("rebalance", F.col("day")),
                                       self.seen, ["batch", "day"])):
                (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))
        finally:
            fresh.unpersist()


def merge_windows(pieces: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Windows of all events from the windows of parts of them: pieces within the gap of each other are one."""
    client = ["property_id", "user_pseudo_id"]
    order = Window.partitionBy(*client).orderBy("window_start", "window_end")
    reached = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.timestamp_diff("MICROSECOND", F.col("reached"), F.col("window_start"))
    starts = F.coalesce(gap > gap_seconds * 1_000_000, F.lit(True)).cast("long")
    numbered = pieces.withColumn("reached", reached).withColumn("starts", starts).withColumn("window_no", F.sum("starts").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*client, "window_no").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"),
        F.sum("events").alias("events"), F.sum("page_views").alias("page_views")).select(*COLUMNS)


def streaming_session_windows(spark: SparkSession, events_path: str, work_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all events that are available now and return the windows of everything seen so far."""
    stream = read_stream(spark, events_path, max_files_per_trigger).where(not_late()).select(
        "event_id", "event_ts", "property_id", "user_pseudo_id", "event_name")
    sink = WindowPieces(work_dir)
    run_available(stream.writeStream.foreachBatch(sink), os.path.join(work_dir, "checkpoint"))
    if not path_exists(spark, sink.pieces):
        return spark.createDataFrame([], PIECES).select(*COLUMNS)
    return merge_windows(spark.read.schema(PIECES).parquet(sink.pieces))
