"""The eight-column dashboard table, from the event report or from saved report pages.

Columns, in export order: point_of_sale, report_date (yyyy-MM-dd text),
source_medium, campaign, sessions, transactions, revenue, channel_group.
Labels are filled after grouping, so keys can repeat (null and empty
sources are separate report rows that both export as '(not set)').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.channels import classify_channel
from trafficlens.functions.cleaning import fill_not_set, format_report_date
from trafficlens.operators.events import DEFAULT_START, traffic_report
from trafficlens.session import materialize
from trafficlens.sources import pages as pg

DASHBOARD_COLUMNS = ["point_of_sale", "report_date", "source_medium", "campaign",
                     "sessions", "transactions", "revenue", "channel_group"]

# Export headers of the dashboard file, in column order.
LOCALIZED_HEADERS = {
    "point_of_sale": "Ponto de Venda",
    "report_date": "Data",
    "source_medium": "Origem / mídia da sessão",
    "campaign": "Campanha da sessão",
    "sessions": "Sessões",
    "transactions": "Transações",
    "revenue": "Receita",
    "channel_group": "Origem Agrupada",
}


def tag_property(df: DataFrame, properties: DataFrame) -> DataFrame:
    """Keep rows of configured properties and add ``point_of_sale`` and ``property_order``."""
    props = properties.select("property_id", "point_of_sale", "property_order")
    return df.join(props, "property_id", "inner")


def project_dashboard(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fill labels, format the date, classify and select the dashboard columns."""
    return df.select(
        *extra,
        "point_of_sale",
        format_report_date("report_date").alias("report_date"),
        fill_not_set("source_medium").alias("source_medium"),
        fill_not_set("campaign").alias("campaign"),
        "sessions", "transactions", "revenue",
        classify_channel("source_medium").alias("channel_group"),
    )


def dashboard_from_report(report: DataFrame, properties: DataFrame) -> DataFrame:
    """Dashboard rows from :func:`traffic_report` output: active rows of configured properties."""
    active = report.where((F.col("sessions") > 0) | (F.col("revenue") > 0))
    return project_dashboard(tag_property(active, properties))


def dashboard_from_events(events: DataFrame, properties: DataFrame,
                          start_date=DEFAULT_START, end_date=None) -> DataFrame:
    """The dashboard computed from raw events: daily report, cleanup, channel, label.

    Events of unconfigured properties are dropped by a semi-join with the
    (broadcast) property list before the report is aggregated, so they never
    reach a shuffle.
    """
    registered = events.join(properties.select("property_id"), "property_id", "left_semi")
    return dashboard_from_report(traffic_report(registered, start_date, end_date), properties)


def dashboard_page_rows(pages: DataFrame, properties: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Report rows that reach the dashboard, for every run present in ``pages``.

    Pages consumed by the paging walk, rows before the first decoding
    failure of each run's property, rows passing the validity rule, of
    configured properties only. Keeps fetch_id, page_offset, position and
    property_order for ordering; metrics stay text. The page metadata (one
    row per page) is materialized once because the walk and the abort rule
    read it several times; pass it as ``meta`` when it is at hand.
    """
    meta = materialize(pg.page_table(pages)) if meta is None else meta
    rows = pg.filter_valid_rows(pg.isolated_rows(pages, meta)).withColumnRenamed("raw_date", "report_date")
    return tag_property(rows, properties)


def dashboard_from_pages(pages: DataFrame, properties: DataFrame, fetch_id: int | None = None,
                         keep_run: bool = False) -> DataFrame:
    """The dashboard of one report run (``fetch_id``), or of every run when it is None.

    With ``keep_run`` the ``fetch_id`` column is kept in front.
    """
    if fetch_id is not None:
        pages = pages.where(F.col("fetch_id") == F.lit(fetch_id))
    extra = ("fetch_id",) if keep_run else ()
    return project_dashboard(dashboard_page_rows(pages, properties), extra)


def ordered_dashboard(pages: DataFrame, properties: DataFrame, fetch_id: int, meta: DataFrame | None = None) -> DataFrame:
    """Dashboard rows of one run numbered in export order, with ``line_number`` from 1.

    Order: property_order, page_offset, position. Line numbers are a page
    base (running sum of kept rows over the small per-page count table)
    plus the row's rank inside its page, so no global single-task window
    is needed.
    """
    rows = dashboard_page_rows(pages.where(F.col("fetch_id") == F.lit(fetch_id)), properties, meta)
    page_key = ["property_order", "property_id", "page_offset"]
    counts = rows.groupBy(*page_key).agg(F.count(F.lit(1)).alias("_n"))
    w_pages = Window.orderBy(*page_key).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(w_pages), F.lit(0))).drop("_n")
    in_page = Window.partitionBy(*page_key).orderBy("position")
    numbered = (
        rows.join(bases, page_key, "inner")
        .withColumn("line_number", (F.col("_base") + F.row_number().over(in_page)).cast("long"))
    )
    return project_dashboard(numbered, ("line_number",))


def union_properties(*frames: DataFrame) -> DataFrame:
    """Append several properties' rows into one table, keeping duplicates (UNION ALL by column name).

    A single partitioned scan that holds every property needs no union; this
    is for rows that come from separate sources.
    """
    if not frames:
        raise ValueError("union_properties needs at least one DataFrame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def localize(df: DataFrame) -> DataFrame:
    """Rename the dashboard columns to the export headers (other columns are dropped)."""
    return df.select(*[F.col(c).alias(LOCALIZED_HEADERS[c]) for c in DASHBOARD_COLUMNS])


__all__ = [
    "DASHBOARD_COLUMNS", "LOCALIZED_HEADERS", "tag_property", "project_dashboard", "dashboard_from_report",
    "dashboard_from_events", "dashboard_page_rows", "dashboard_from_pages", "ordered_dashboard",
    "localize", "union_properties",
]
