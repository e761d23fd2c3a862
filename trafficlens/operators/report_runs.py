"""Archived report runs: which arrived whole, which may be published, and how their figures changed.

A run requests one report per configured property. It is publishable when every
one of them arrived whole: all announced rows, no failed or missing page, and no
row that stopped decoding. Everything here is decided on page metadata (one row
per page); payloads are only parsed again for the rows of publishable runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.cleaning import FLOAT_PATTERN, format_report_date, is_calendar_date, parse_int64
from trafficlens.operators.dashboard import dashboard_page_rows, project_dashboard
from trafficlens.session import materialize
from trafficlens.sources import pages as pg

VERSION_KEY = ["point_of_sale", "report_date", "source_medium", "campaign"]
AMOUNT = "decimal(38,6)"
SUMS = ["sessions", "transactions", "revenue"]


def configured_page_table(pages: DataFrame, properties: DataFrame) -> DataFrame:
    """Page metadata of the configured properties; other properties' payloads are never parsed."""
    return materialize(pg.page_table(pages.join(properties.select("property_id"), "property_id", "left_semi")))


def run_coverage(runs: DataFrame, meta: DataFrame, properties: DataFrame) -> DataFrame:
    """How much of its report each run of ``runs`` (fetch_id) has for every configured property.

    ``status`` is 'missing' without any saved page, 'failed' when no page could be used, 'complete' when the whole
    report is there and every row of it can be used, else 'partial'. A run whose reports are all complete is
    ``publishable``.
    """
    survived = pg.surviving_pages(meta).groupBy(*pg.RUN_KEY).agg(F.sum(F.coalesce("row_limit", "n_rows")).alias("survived"))
    saved = pg.page_completeness(meta).join(survived, pg.RUN_KEY, "left")
    asked = runs.select("fetch_id").distinct().crossJoin(properties.select("property_id", "point_of_sale"))
    kept = F.coalesce("rows_kept", F.lit(0))
    dropped = (kept - F.coalesce("survived", F.lit(0))).cast("long")
    status = (F.when(F.col("pages_saved").isNull(), "missing").when(F.col("pages_kept") == 0, "failed")
              .when(F.col("complete") & (dropped == 0), "complete").otherwise("partial"))
    found = asked.join(saved, pg.RUN_KEY, "left").select(
        *pg.RUN_KEY, "point_of_sale", status.alias("status"), F.coalesce("pages_saved", F.lit(0)).alias("pages_saved"),
        kept.alias("rows_kept"), "expected_rows", dropped.alias("rows_dropped"))
    return found.withColumn("publishable", F.bool_and(F.col("status") == "complete").over(Window.partitionBy("fetch_id")))


def publishable_runs(coverage: DataFrame, meta: DataFrame) -> DataFrame:
    """Publishable runs with the earliest and latest time at which their pages were saved: fetch_id, began_at, fetched_at."""
    times = meta.groupBy("fetch_id").agg(F.min("fetched_at").alias("began_at"), F.max("fetched_at").alias("fetched_at"))
    return times.join(coverage.where("publishable").select("fetch_id").distinct(), "fetch_id", "left_semi")


def _amount(text: str) -> Column:
    """A revenue text as a number with six decimals; what is no finite number counts 0."""
    number = F.concat(F.regexp_extract(text, FLOAT_PATTERN, 1), F.regexp_extract(text, FLOAT_PATTERN, 2))
    return F.coalesce(number.try_cast(AMOUNT), F.lit(0).cast(AMOUNT))


def _sums() -> list[Column]:
    return [F.sum(parse_int64("sessions")).alias("sessions"),
            F.sum(F.coalesce(parse_int64("transactions"), F.lit(0))).alias("transactions"),
            F.sum(_amount("revenue")).cast(AMOUNT).alias("revenue")]


def run_figures(pages: DataFrame, meta: DataFrame, properties: DataFrame, runs: DataFrame) -> DataFrame:
    """The dashboard figures of each of ``runs``, summed over repeated keys."""
    chosen = runs.select("fetch_id")
    rows = project_dashboard(dashboard_page_rows(pages.join(chosen, "fetch_id", "left_semi"), properties,
                                                 meta.join(chosen, "fetch_id", "left_semi")), ("fetch_id",))
    return rows.groupBy("fetch_id", *VERSION_KEY, "channel_group").agg(*_sums())


def numbered_runs(runs: DataFrame) -> DataFrame:
    """``runs`` in order of time (ties: fetch_id) as fetch_id, nth and next_fetch_id. One row per run, so one task can sort them."""
    order = Window.orderBy("fetched_at", "fetch_id")
    return runs.select("fetch_id", F.row_number().over(order).alias("nth"), F.lead("fetch_id").over(order).alias("next_fetch_id"))


def version_history(figures: DataFrame, runs: DataFrame) -> DataFrame:
    """Dashboard figures with the runs between which they held.

    One row per key and longest stretch of consecutive ``runs`` (see :func:`numbered_runs`) with the same sums:
    ``valid_from`` is its first run and ``valid_to`` the run after it, null while the figures still hold. A key
    that vanishes and returns starts a new row.
    """
    by_run = Window.partitionBy(*VERSION_KEY).orderBy("nth")
    same = reduce(lambda a, b: a & b, [F.lag(c).over(by_run).eqNullSafe(F.col(c)) for c in SUMS],
                  F.lag("nth").over(by_run) == F.col("nth") - 1)
    changes = figures.join(runs, "fetch_id").withColumn("changed", F.when(same, 0).otherwise(1))
    stretches = changes.withColumn("stretch", F.sum("changed").over(by_run.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy(*VERSION_KEY, "channel_group", *SUMS, "stretch").agg(
        F.min_by("fetch_id", "nth").alias("valid_from"), F.max_by("next_fetch_id", "nth").alias("valid_to")).drop("stretch")


def figures_as_of(versions: DataFrame, runs: DataFrame, fetch_id: int) -> DataFrame:
    """The rows of a version history that held at one of its ``runs``."""
    nth = runs.where(F.col("fetch_id") == fetch_id).select(F.col("nth").alias("at"))
    begins = runs.select(F.col("fetch_id").alias("valid_from"), F.col("nth").alias("first"))
    ends = runs.select(F.col("fetch_id").alias("valid_to"), F.col("nth").alias("end"))
    held = versions.join(begins, "valid_from").join(ends, "valid_to", "left").crossJoin(F.broadcast(nth))
    return held.where((F.col("first") <= F.col("at")) & (F.col("end").isNull() | (F.col("at") < F.col("end")))).select(*versions.columns)


def settling_curve(pages: DataFrame, meta: DataFrame, coverage: DataFrame, properties: DataFrame) -> DataFrame:
    """How much of a day's final figures a report stated, by the days that had passed since.

    Every complete report is compared date by date with the newest one of its property; what only one of them
    states counts 0 in the other. ``unchanged`` of the ``compared`` dates had the same three sums, and each share is
    the older reports' total over the newest's.
    """
    complete = coverage.where("status = 'complete'").select(*pg.RUN_KEY)
    began = meta.groupBy("fetch_id").agg(F.to_date(F.min("fetched_at")).alias("began"))
    reports = meta.join(complete, pg.RUN_KEY, "left_semi").groupBy(*pg.RUN_KEY).agg(F.max("fetched_at").alias("fetched_at"))
    newest = reports.groupBy("property_id").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest")).select(
        "property_id", F.col("newest.fetch_id").alias("newest_id"))
    reports = reports.select(*pg.RUN_KEY).join(newest, "property_id").join(began, "fetch_id")
    rows = dashboard_page_rows(pages.join(complete, pg.RUN_KEY, "left_semi"), properties, meta.join(complete, pg.RUN_KEY, "left_semi"))
    days = materialize(rows.groupBy(*pg.RUN_KEY, format_report_date("report_date").alias("report_date")).agg(*_sums()))

    last = days.join(newest, (days["property_id"] == newest["property_id"]) & (F.col("fetch_id") == F.col("newest_id"))).select(
        days["property_id"], "report_date", *(F.col(c).alias(f"last_{c}") for c in SUMS))
    older = reports.where("fetch_id != newest_id")
    none = [F.lit(None).alias(c) for c in SUMS]
    stated = older.join(days, pg.RUN_KEY).select(*pg.RUN_KEY, "began", "report_date", *SUMS, *(F.lit(None).alias(f"last_{c}") for c in SUMS))
    final = older.join(last, "property_id").select(*pg.RUN_KEY, "began", "report_date", *none, *(f"last_{c}" for c in SUMS))
    both = [*SUMS, *(f"last_{c}" for c in SUMS)]
    pairs = stated.unionByName(final).groupBy(*pg.RUN_KEY, "began", "report_date").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in both))
    age = F.date_diff("began", F.try_to_date("report_date", "yyyy-MM-dd"))
    pairs = pairs.where(is_calendar_date("report_date")).withColumn("age_days", age).where("age_days >= 1")
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"last_{c}") for c in SUMS])
    shares = [(F.sum(c).cast("double") / F.nullif(F.sum(f"last_{c}").cast("double"), F.lit(0.0))).alias(f"{c}_share") for c in SUMS]
    curve = pairs.groupBy("property_id", "age_days").agg(F.count(F.lit(1)).alias("compared"), F.count_if(same).alias("unchanged"), *shares)
    return curve.join(properties.select("property_id", "point_of_sale"), "property_id").select(
        "property_id", "age_days", "point_of_sale", "compared", "unchanged", *(f"{c}_share" for c in SUMS))
