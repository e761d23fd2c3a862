"""Saved report pages: parsing, copy selection, paging walk, row decoding.

A report run ("fetch") saved one JSON page per request. The jobs here
re-create what the report fetcher's paging loop consumed: per run and property it
walked offsets 0, L, 2L, ..., stopped before a missing or failed page and
after the first short page, and aborted the property at the first usable
row it could not decode.

Payloads are parsed with a fixed schema; a page is failed when its payload
is null, blank, not one complete JSON object, or carries an ``error``.
Identical saved copies are told apart by their physical position
(``copy_file``, ``copy_row`` from :func:`trafficlens.sources.tables.read_pages`):
the small page-metadata table picks one copy per page, and the big parsed
rows are filtered against it with a size-checked broadcast, so payloads
are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.cleaning import rejection_reason, valid_row_condition

PAGE_KEY = ["fetch_id", "property_id", "page_offset"]
RUN_KEY = ["fetch_id", "property_id"]
COPY_KEY = ["copy_file", "copy_row"]

REPORT_ROW_TYPE = (
    "array<struct<dimension_values: array<struct<value: string>>, "
    "metric_values: array<struct<value: string>>>>"
)
# row_count is read as text so that an unexpected type never marks the whole page corrupt.
PAYLOAD_SCHEMA = f"array<struct<row_count: string, error: string, rows: {REPORT_ROW_TYPE}>>"

ROW_COLUMNS = ["fetch_id", "property_id", "page_offset", "position", "n_dims", "raw_date",
               "source_medium", "campaign", "sessions", "transactions", "revenue"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``row_count``, ``error``, ``failed``, ``failure_reason``, ``rows`` and ``n_rows``."""
    # Read as the only element of an array: text after the object then makes the payload malformed.
    found = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), PAYLOAD_SCHEMA)
    # Exploded as a single element, so that the optimizer can't repeat the parsing in each expression that reads it.
    parsed = pages.withColumn("_found", F.explode_outer(F.array(found))).withColumn(
        "_j", F.when(F.size("_found") == 1, F.get("_found", F.lit(0))))
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(F.trim(F.col("payload")) == "", F.lit("empty_payload"))
        .when(F.col("_j").isNull(), F.lit("malformed_payload"))
        .when(F.col("_j.error").isNotNull(), F.concat(F.lit("error: "), F.col("_j.error")))
    )
    failed = reason.isNotNull()
    return (
        parsed
        .withColumn("failure_reason", reason)
        .withColumn("failed", failed)
        .withColumn("row_count", F.when(~failed, F.col("_j.row_count").try_cast("bigint")))
        .withColumn("error", F.col("_j.error"))
        .withColumn("rows", F.when(~failed, F.col("_j.rows")))
        .withColumn("n_rows", F.coalesce(F.size(F.col("rows")), F.lit(0)).cast("long"))
        .withColumn("first_defect", first_defect_position(F.col("rows")))
        .drop("_found", "_j")
    )


def _row_is_valid(r) -> Column:
    mets = r["metric_values"]
    return valid_row_condition(F.get(mets, 0)["value"], F.get(mets, 2)["value"], F.coalesce(F.size(mets), F.lit(0)))


def _row_is_defective(r) -> Column:
    dims = r["dimension_values"]
    undecodable = (F.coalesce(F.size(dims), F.lit(0)) < 3) | F.get(dims, 0)["value"].isNull()
    return _row_is_valid(r) & undecodable


def first_defect_position(rows: Column) -> Column:
    """0-based position of the page's first usable row that cannot be decoded, or null.

    Evaluated on the parsed array with higher-order functions, so the abort
    rule can be resolved on page metadata without exploding the rows.
    """
    return F.array_min(F.transform(rows, lambda r, i: F.when(_row_is_defective(r), i)))


def page_table(pages: DataFrame, defects: bool = True) -> DataFrame:
    """One row per distinct page with its metadata and the chosen saved copy.

    Columns: fetch_id, property_id, page_offset, page_limit, fetched_at,
    row_count, error, failed, failure_reason, n_rows, copy_file, copy_row,
    and with ``defects`` the position of the first undecodable usable row.
    """
    fields = [*COPY_KEY, "page_limit", "fetched_at", "row_count", "error", "failed", "failure_reason", "n_rows"]
    if defects:
        fields.append("first_defect")
    meta = parse_pages(pages).select(*PAGE_KEY, F.struct(*fields).alias("m"))
    return meta.groupBy(*PAGE_KEY).agg(F.min("m").alias("m")).select(*PAGE_KEY, "m.*")


def _chosen_copies(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Parsed pages restricted to the chosen copies in ``chosen`` (matched on copy position)."""
    keys = chosen.select(*COPY_KEY).distinct()
    return parse_pages(pages).join(keys, COPY_KEY, "left_semi")


def scan_report_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct page: parsed rows, ``row_count``, ``error`` and ``failed``."""
    return _chosen_copies(pages, page_table(pages, defects=False)).select(
        "fetch_id", "property_id", "page_offset", "page_limit", "row_count", "error", "failed", "rows")


def walk_pages(pages_meta: DataFrame) -> DataFrame:
    """Every distinct page with ``reached`` and ``kept`` flags of the paging walk.

    Per (fetch_id, property_id) with ``L`` the limit of its offset-0 page,
    the walk visits offsets 0, L, 2L, ...; it stops before a missing page,
    at a failed page (visited, not kept) and after a page with fewer than
    ``L`` rows. Pages off that grid, after a gap or after the stop are not
    reached. The window runs over page metadata only (one row per page).
    """
    first = pages_meta.where(F.col("page_offset") == 0).select(*RUN_KEY, F.col("page_limit").alias("_L"))
    m = pages_meta.join(first, RUN_KEY, "left")
    on_grid = F.coalesce(
        (F.col("_L") > 0) & (F.col("page_offset") >= 0)
        & (F.pmod(F.col("page_offset"), F.when(F.col("_L") > 0, F.col("_L")).otherwise(F.lit(1))) == 0),
        F.lit(False))
    m = m.withColumn("_on_grid", on_grid)
    w = Window.partitionBy(*RUN_KEY, "_on_grid").orderBy("page_offset")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    walked = (
        m.withColumn("_idx", F.when(F.col("_on_grid"), (F.col("page_offset") / F.col("_L")).cast("long")))
        .withColumn("_rn", F.row_number().over(w) - 1)
        .withColumn("_failed_before", F.coalesce(F.max(F.col("failed").cast("int")).over(before), F.lit(0)))
        .withColumn("_short_before", F.coalesce(F.max((F.col("n_rows") < F.col("_L")).cast("int")).over(before), F.lit(0)))
    )
    reached = F.coalesce(
        F.col("_on_grid") & (F.col("_idx") == F.col("_rn")) & (F.col("_failed_before") == 0) & (F.col("_short_before") == 0),
        F.lit(False))
    return (
        walked.withColumn("reached", reached)
        .withColumn("kept", F.col("reached") & ~F.col("failed"))
        .drop("_L", "_on_grid", "_idx", "_rn", "_failed_before", "_short_before")
    )


def assemble_pages(pages_meta: DataFrame) -> DataFrame:
    """The pages the paging loop consumed (see :func:`walk_pages`), from :func:`page_table` output."""
    return walk_pages(pages_meta).where(F.col("kept")).drop("reached", "kept")


def page_audit(pages_meta: DataFrame) -> DataFrame:
    """Every distinct page with rows brought (before filtering), failure flag and whether it was consumed."""
    return walk_pages(pages_meta).select(*PAGE_KEY, "page_limit", "n_rows", "failed", "kept")


def explode_rows(parsed_pages: DataFrame) -> DataFrame:
    """Decode the rows of parsed pages: dimension values 0-2 and metric values 0-2 as text.

    Adds ``n_metrics`` (used by the validity rule) besides the report-row columns.
    """
    ex = parsed_pages.select(*PAGE_KEY, F.posexplode("rows").alias("position", "r"))
    dims = F.col("r.dimension_values")
    mets = F.col("r.metric_values")
    return ex.select(
        *PAGE_KEY,
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.size(dims), F.lit(0)).cast("int").alias("n_dims"),
        F.get(dims, 0)["value"].alias("raw_date"),
        F.get(dims, 1)["value"].alias("source_medium"),
        F.get(dims, 2)["value"].alias("campaign"),
        F.get(mets, 0)["value"].alias("sessions"),
        F.get(mets, 1)["value"].alias("transactions"),
        F.get(mets, 2)["value"].alias("revenue"),
        F.coalesce(F.size(mets), F.lit(0)).cast("int").alias("n_metrics"),
    )


def report_rows(pages: DataFrame) -> DataFrame:
    """Rows of every non-failed page (one copy each), paging rules not applied."""
    meta = page_table(pages, defects=False).where(~F.col("failed"))
    return explode_rows(_chosen_copies(pages, meta))


def failed_pages(pages_meta: DataFrame) -> DataFrame:
    """Quarantine of unusable pages with the reason they were rejected."""
    return pages_meta.where(F.col("failed")).select(*PAGE_KEY, "page_limit", "fetched_at", "failure_reason")


def kept_rows(pages: DataFrame, pages_meta: DataFrame | None = None) -> DataFrame:
    """Rows of the pages chosen by :func:`assemble_pages`."""
    meta = page_table(pages) if pages_meta is None else pages_meta
    kept = assemble_pages(meta)
    return explode_rows(_chosen_copies(pages, kept))


def surviving_pages(pages_meta: DataFrame) -> DataFrame:
    """Kept pages that still contribute rows after the abort rule, with ``row_limit``.

    Per (fetch_id, property_id) the first defect is the smallest
    (page_offset, first_defect) over kept pages. Pages before it keep all
    rows (``row_limit`` null), its page keeps positions below the defect,
    and later pages are dropped. Works on page metadata only.
    """
    kept = assemble_pages(pages_meta)
    first = (kept.where(F.col("first_defect").isNotNull()).groupBy(*RUN_KEY)
             .agg(F.min(F.struct("page_offset", "first_defect")).alias("_d")))
    j = kept.join(first, RUN_KEY, "left")
    limit = F.when(F.col("page_offset") == F.col("_d.page_offset"), F.col("_d.first_defect"))
    return (j.where(F.col("_d").isNull() | (F.col("page_offset") <= F.col("_d.page_offset")))
            .withColumn("row_limit", limit).drop("_d"))


def isolated_rows(pages: DataFrame, pages_meta: DataFrame | None = None) -> DataFrame:
    """Rows of consumed pages before each run's property's first decoding failure.

    Same result as ``isolate_failures(kept_rows(pages))``, but the cut is
    decided on page metadata, so the payloads are parsed once for metadata
    and once for the surviving rows, and dropped pages are never exploded.
    """
    meta = page_table(pages) if pages_meta is None else pages_meta
    keep = surviving_pages(meta)
    limits = keep.select(*COPY_KEY, "row_limit")
    parsed = parse_pages(pages).join(limits, COPY_KEY, "inner")
    rows = explode_rows(parsed.withColumn("rows", F.when(
        F.col("row_limit").isNull(), F.col("rows")).otherwise(F.slice("rows", 1, F.col("row_limit")))))
    return rows


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Rows whose sessions and revenue both parse and at least one of them is positive."""
    n_metrics = "n_metrics" if "n_metrics" in rows.columns else None
    return rows.where(valid_row_condition("sessions", "revenue", n_metrics))


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows dropped by the validity rule, with the first reason that applies."""
    if "n_metrics" in rows.columns:
        n_metrics = F.col("n_metrics")
    else:
        n_metrics = F.when(F.col("revenue").isNotNull(), F.lit(3)).otherwise(F.lit(0))
    return (
        rows.withColumn("reason", rejection_reason("sessions", "revenue", n_metrics))
        .where(F.col("reason").isNotNull())
        .select(*PAGE_KEY, "position", "sessions", "transactions", "revenue", "reason")
    )


def isolate_failures(rows: DataFrame) -> DataFrame:
    """Drop a run's property from its first usable row that cannot be decoded on.

    A row is defective when it passes the validity rule but has fewer than
    three dimension values or a null date. The first defect per
    (fetch_id, property_id) is a small aggregate joined back by broadcast.
    """
    defect = valid_row_condition("sessions", "revenue", "n_metrics" if "n_metrics" in rows.columns else None) & (
        (F.col("n_dims") < 3) | F.col("raw_date").isNull())
    first = (
        rows.where(defect).groupBy(*RUN_KEY)
        .agg(F.min(F.struct("page_offset", "position")).alias("_first_defect"))
    )
    joined = rows.join(first, RUN_KEY, "left")
    return joined.where(
        F.col("_first_defect").isNull() | (F.struct("page_offset", "position") < F.col("_first_defect"))
    ).drop("_first_defect")


def latest_fetch_id(pages: DataFrame) -> int | None:
    """The run with the latest ``fetched_at`` (ties: larger fetch_id); one scalar to the driver."""
    row = pages.select(F.max(F.struct("fetched_at", "fetch_id")).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"]["fetch_id"])


def page_completeness(pages_meta: DataFrame) -> DataFrame:
    """Per run and property: whether the saved pages delivered the whole report.

    ``gap`` is true when some saved offset is not reached by the walk;
    ``complete`` requires no failed page, no gap and as many kept rows as
    the largest ``row_count`` announced by a good page.
    """
    walked = walk_pages(pages_meta)
    out = walked.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("pages_saved"),
        F.count(F.when(F.col("kept"), 1)).alias("pages_kept"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_rows"))), F.lit(0)).cast("long").alias("rows_kept"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_pages"),
        F.max((~F.col("reached")).cast("int")).alias("_gap"),
        F.max(F.when(~F.col("failed"), F.col("row_count"))).alias("expected_rows"),
    )
    return out.select(
        *RUN_KEY, "pages_saved", "pages_kept", "rows_kept", "failed_pages",
        (F.col("_gap") == 1).alias("gap"), "expected_rows",
        F.coalesce((F.col("failed_pages") == 0) & (F.col("_gap") == 0) & (F.col("rows_kept") == F.col("expected_rows")),
                   F.lit(False)).alias("complete"),
    )


def decided_runs(pages_meta: DataFrame) -> DataFrame:
    """(fetch_id, property_id) whose consumed pages can no longer change as more pages arrive.

    A run is decided once its walk has stopped for a reason later pages
    cannot undo: a kept short page, a reached failed page, or a missing
    offset with a saved page beyond it.
    """
    walked = walk_pages(pages_meta)
    first = pages_meta.where(F.col("page_offset") == 0).select(*RUN_KEY, F.col("page_limit").alias("_L"))
    per_run = walked.join(first, RUN_KEY, "left").groupBy(*RUN_KEY).agg(
        F.max((F.col("reached") & F.col("failed")).cast("int")).alias("_failed_stop"),
        F.max((F.col("kept") & (F.col("n_rows") < F.col("_L"))).cast("int")).alias("_short_stop"),
        F.count(F.when(F.col("kept"), 1)).alias("_n_kept"),
        F.max("page_offset").alias("_max_offset"),
        F.max("_L").alias("_L"),
    )
    next_offset = F.col("_n_kept") * F.coalesce(F.col("_L"), F.lit(0))
    gap_then_page = F.col("_max_offset") > next_offset
    return per_run.where(
        (F.coalesce(F.col("_failed_stop"), F.lit(0)) == 1) | (F.coalesce(F.col("_short_stop"), F.lit(0)) == 1)
        | gap_then_page
    ).select(*RUN_KEY)
