"""Readers of the Parquet input tables.

Every reader takes the folder that holds the tables (or a full path) and
applies nothing but column selection, so Catalyst can push filters and
projections of the calling job down into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EVENTS = "traffic_events"
PROPERTIES = "analytics_properties"
PAGES = "report_pages"
ARCHIVE = "report_archive"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``: a ``.parquet`` file or directory."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The collected events (one row per delivery; re-deliveries are identical rows)."""
    return read_table(spark, folder, EVENTS)


def read_properties(spark: SparkSession, folder: str) -> DataFrame:
    """The configured analytics properties: ``property_id, point_of_sale, property_order``."""
    return read_table(spark, folder, PROPERTIES).select("property_id", "point_of_sale", "property_order")


def read_pages(spark: SparkSession, folder: str, table: str = PAGES) -> DataFrame:
    """Saved report pages (``table`` may name the archive of scheduled runs) with ``copy_file`` and ``copy_row``, which tell identical saved copies apart.

    They are the physical position of the row, which is stable when a task is recomputed, so one copy of each page can
    be chosen without shuffling the payloads.
    """
    df = read_table(spark, folder, table)
    return df.select(
        "fetch_id", "property_id", "page_offset", "page_limit", "fetched_at", "payload",
        df["_metadata.file_path"].alias("copy_file"), df["_metadata.row_index"].alias("copy_row"),
    )
