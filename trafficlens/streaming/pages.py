"""Streaming load of saved report pages: a run's dashboard rows are appended once its pages are decided.

Pages arrive in save order. A ``foreachBatch`` sink stores each new page
once (partitioned by run), then for every (run, property) touched by the
batch re-walks its stored pages; runs whose consumed pages are decided
(see :func:`trafficlens.sources.pages.decided_runs`) get their dashboard
rows written into their own (fetch_id, property_id) partition of the
result. Replacing that partition makes a replayed batch harmless, so a
restart never emits a run twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.dashboard import dashboard_page_rows, project_dashboard
from trafficlens.sources import pages as pg
from trafficlens.streaming.common import path_exists, read_stream, run_available

PAGE_COLUMNS = ["fetch_id", "property_id", "page_offset", "page_limit", "fetched_at", "payload"]


def read_page_store(spark: SparkSession, store: str) -> DataFrame:
    df = spark.read.parquet(store)
    return df.select(*PAGE_COLUMNS, df["_metadata.file_path"].alias("copy_file"),
                     df["_metadata.row_index"].alias("copy_row"))


class PageIngest:
    """``foreachBatch`` sink for saved pages."""

    def __init__(self, store: str, target: str, properties: DataFrame):
        self.store, self.target, self.properties = store, target, properties

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*PAGE_COLUMNS).dropDuplicates(pg.PAGE_KEY)
        runs = [r[0] for r in batch.select("fetch_id").distinct().collect()]  # runs of one micro-batch
        if not runs:
            return
        fresh = batch
        if path_exists(spark, self.store):
            have = spark.read.parquet(self.store).where(F.col("fetch_id").isin(runs)).select(*pg.PAGE_KEY)
            fresh = batch.join(have, pg.PAGE_KEY, "left_anti")
        fresh.write.mode("append").partitionBy("fetch_id").parquet(self.store)
        pages = read_page_store(spark, self.store).where(F.col("fetch_id").isin(runs))
        touched = batch.select(*pg.RUN_KEY).distinct()
        decided = pg.decided_runs(pg.page_table(pages, defects=False)).join(touched, pg.RUN_KEY, "left_semi")
        rows = dashboard_page_rows(pages.join(decided, pg.RUN_KEY, "left_semi"), self.properties)
        out = project_dashboard(rows, ("fetch_id", "property_id"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("fetch_id", "property_id").parquet(self.target))


def streaming_page_ingest(spark: SparkSession, pages_path: str, properties: DataFrame, work_dir: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Run the page stream over everything available and return the appended dashboard rows."""
    target = os.path.join(work_dir, "result")
    sink = PageIngest(os.path.join(work_dir, "store"), target, properties)
    stream = read_stream(spark, pages_path, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(sink), os.path.join(work_dir, "checkpoint"))
    cols = ["fetch_id", "point_of_sale", "report_date", "source_medium", "campaign", "sessions",
            "transactions", "revenue", "channel_group"]
    schema = ("point_of_sale string, report_date string, source_medium string, campaign string, sessions string, "
              "transactions string, revenue string, channel_group string, fetch_id bigint, property_id string")
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema).select(*cols)
    return spark.read.schema(schema).parquet(target).select(*cols)
