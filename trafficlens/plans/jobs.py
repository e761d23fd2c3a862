"""Catalogue of jobs, one per report, each a function of ``(spark, tables)``.

``tables`` is the folder that holds ``traffic_events``, ``report_pages`` and
``analytics_properties`` as Parquet. Each function returns a lazy DataFrame;
the caller decides whether to collect, write or stream it. Jobs that must
also write files live in :mod:`trafficlens.plans.refresh`.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.channels import DEFAULT_RULES, classify_channel, rules_from_spec
from trafficlens.operators import attribution as at
from trafficlens.operators import customers as cu
from trafficlens.operators import dashboard as dash
from trafficlens.operators import events as ev
from trafficlens.operators import graph as gr
from trafficlens.operators import journeys as jo
from trafficlens.operators import modeling as mo
from trafficlens.operators import quality as qa
from trafficlens.operators import report_runs as rr
from trafficlens.operators import rollups as ru
from trafficlens.operators import sessions as se
from trafficlens.operators import sketches as sk
from trafficlens.plans import refresh as rf
from trafficlens.session import materialize, scratch_folder
from trafficlens.sources import pages as pg
from trafficlens.sources.tables import ARCHIVE, read_events, read_pages, read_properties, table_path
from trafficlens.streaming import pages as sp
from trafficlens.streaming import refresh as sr
from trafficlens.streaming import sessions as ss


# ---------------------------------------------------------------- events and channels

def traffic_report(spark: SparkSession, tables: str, start_date=ev.DEFAULT_START, end_date=None) -> DataFrame:
    """Daily sessions, transactions and revenue per property, date, source / medium and campaign."""
    return ev.traffic_report(read_events(spark, tables), start_date, end_date)


def classify_channel_table(spark: SparkSession, tables: str) -> DataFrame:
    """Channel of every distinct source / medium value of the events (null included)."""
    sources = read_events(spark, tables).select("source_medium").distinct()
    return sources.select("source_medium", classify_channel("source_medium").alias("channel_group"))


def classify_with_custom_rules(spark: SparkSession, tables: str, rules=None, default: str = "Others") -> DataFrame:
    """Channel of every distinct source / medium under a caller-supplied ordered rule list.

    ``rules`` is a sequence of ``(test, terms, channel)`` with test one of
    ``equals_any``, ``contains_any``, ``contains_all``; by default the
    built-in list, so the result equals :func:`classify_channel_table`.
    """
    parsed = DEFAULT_RULES if rules is None else rules_from_spec(rules)
    sources = read_events(spark, tables).select("source_medium").distinct()
    return sources.select("source_medium", classify_channel("source_medium", parsed, default).alias("channel_group"))


def deduplicate_events(spark: SparkSession, tables: str) -> DataFrame:
    """The event table with every re-delivered event kept once."""
    return ev.dedupe_events(read_events(spark, tables))


def session_facts(spark: SparkSession, tables: str) -> DataFrame:
    """One row per session with its span, source, channel, events and purchases."""
    return ev.session_facts(read_events(spark, tables))


# ---------------------------------------------------------------- dashboards

def dashboard_export_from_events(spark: SparkSession, tables: str, start_date=ev.DEFAULT_START,
                                 end_date=None) -> DataFrame:
    """The dashboard computed from raw events."""
    return dash.dashboard_from_events(read_events(spark, tables), read_properties(spark, tables),
                                      start_date, end_date)


def _run_or_latest(pages: DataFrame, fetch_id: int | None) -> int | None:
    return pg.latest_fetch_id(pages) if fetch_id is None else fetch_id


def dashboard_export_from_pages(spark: SparkSession, tables: str, fetch_id: int | None = None) -> DataFrame:
    """The dashboard of one saved report run (default: the latest fetched)."""
    pages = read_pages(spark, tables)
    run = _run_or_latest(pages, fetch_id)
    if run is None:
        return dash.dashboard_from_pages(pages.limit(0), read_properties(spark, tables))
    return dash.dashboard_from_pages(pages, read_properties(spark, tables), run)


def dashboard_fetch_history(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard of every saved run side by side, with ``fetch_id``."""
    return dash.dashboard_from_pages(read_pages(spark, tables), read_properties(spark, tables), keep_run=True)


def dashboard_ordered_export(spark: SparkSession, tables: str, fetch_id: int | None = None) -> DataFrame:
    """One run's dashboard numbered in export order (Site, then App, arrival order)."""
    pages = read_pages(spark, tables)
    run = _run_or_latest(pages, fetch_id)
    return dash.ordered_dashboard(pages, read_properties(spark, tables), -1 if run is None else run)


# ---------------------------------------------------------------- report pages

def scan_report_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct saved page parsed with the fixed response schema."""
    return pg.scan_report_pages(read_pages(spark, tables))


def _page_meta(spark: SparkSession, tables: str, defects: bool = False) -> DataFrame:
    return materialize(pg.page_table(read_pages(spark, tables), defects))


def page_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rows brought, failure flag and consumption flag of every distinct page."""
    return pg.page_audit(_page_meta(spark, tables))


def assemble_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The pages the paging loop consumed, per run and property."""
    return pg.assemble_pages(_page_meta(spark, tables)).select(*pg.PAGE_KEY, "n_rows")


def report_page_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Typed report rows of every non-failed page of every run."""
    return pg.report_rows(read_pages(spark, tables)).select(*pg.ROW_COLUMNS)


def isolate_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of consumed pages before each run's property's first decoding failure."""
    return pg.isolated_rows(read_pages(spark, tables), _page_meta(spark, tables, defects=True)).select(*pg.ROW_COLUMNS)


def filter_valid_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Ingested report rows that pass the validity rule."""
    return pg.filter_valid_rows(pg.report_rows(read_pages(spark, tables))).select(*pg.ROW_COLUMNS)


def rejected_report_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Ingested report rows dropped by the validity rule, with the reason."""
    return pg.rejected_rows(pg.report_rows(read_pages(spark, tables)))


def page_completeness_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and property, whether the saved pages delivered the whole report."""
    return pg.page_completeness(_page_meta(spark, tables))


# ---------------------------------------------------------------- archived report runs

def report_run_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per archived run and configured property, whether its report arrived whole, in part or not at all."""
    pages, properties = read_pages(spark, tables, ARCHIVE), read_properties(spark, tables)
    return rr.run_coverage(pages, rr.configured_page_table(pages, properties), properties).select(
        "fetch_id", "property_id", "point_of_sale", "status", "pages_saved", "rows_kept", "expected_rows", "rows_dropped",
        "publishable")


PUBLISHED = ("fetch_id long, line_number long, point_of_sale string, report_date string, source_medium string, "
             "campaign string, sessions string, transactions string, revenue string, channel_group string")


def publish_checked_export(spark: SparkSession, tables: str, fetch_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish the newest whole report run (or the one asked for) as one CSV file; no rows when it is refused."""
    try:
        return rf.publish_report_run(spark, tables, out_dir or _work_dir(spark, "published"), fetch_id)
    except rf.IncompleteRunError as refusal:
        logging.getLogger(__name__).warning("Not published: %s", refusal)
        return spark.createDataFrame([], PUBLISHED)


def dashboard_through_today(spark: SparkSession, tables: str, out_dir: str | None = None, end_date=None) -> DataFrame:
    """The newest whole report run, continued from raw events up to today, exported as CSV."""
    return rf.export_dashboard_through_today(spark, tables, out_dir or _work_dir(spark, "through-today"), end_date)


def dashboard_version_history(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Dashboard figures of all whole archived runs with the runs between which each held, written as a table."""
    path = rf.write_version_history(spark, tables, path or _work_dir(spark, "dashboard-versions"))
    return spark.read.parquet(path)


def report_settling_curve(spark: SparkSession, tables: str) -> DataFrame:
    """How much of a day's later figures a report states one, two or more days after it."""
    pages, properties = read_pages(spark, tables, ARCHIVE), read_properties(spark, tables)
    meta = rr.configured_page_table(pages, properties)
    return rr.settling_curve(pages, meta, materialize(rr.run_coverage(pages, meta, properties)), properties)


# ---------------------------------------------------------------- dashboard rollups


def _event_dashboard(spark: SparkSession, tables: str, end_date=None) -> DataFrame:
    return dashboard_export_from_events(spark, tables, ev.DEFAULT_START, end_date)


def _channel_daily(spark: SparkSession, tables: str) -> DataFrame:
    return ru.channel_daily_totals(_event_dashboard(spark, tables))


def channel_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sessions, transactions and revenue per point of sale and channel."""
    return _channel_daily(spark, tables)


def campaign_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sessions, transactions and revenue per point of sale and campaign."""
    return ru.campaign_daily_totals(_event_dashboard(spark, tables))


def channel_monthly_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly sums and conversion rate per point of sale and channel."""
    return ru.channel_monthly_totals(_event_dashboard(spark, tables))


def campaign_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Totals, conversion rate and revenue per session per campaign."""
    return ru.campaign_performance(_event_dashboard(spark, tables))


def source_medium_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Totals per exported source / medium with its channel and session share."""
    return ru.source_medium_performance(_event_dashboard(spark, tables))


def top_campaigns_by_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """The ten campaigns with most revenue per point of sale and month."""
    return ru.top_campaigns_by_revenue(_event_dashboard(spark, tables))


def channel_share_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Each channel's share of the day's sessions and revenue."""
    return ru.channel_share_daily(_channel_daily(spark, tables))


def rolling_7day_channel_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Seven-day rolling sessions and revenue per point of sale and channel."""
    return ru.rolling_7day_channel_sessions(_channel_daily(spark, tables))


def week_over_week_channel_change(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly sums against the previous week."""
    return ru.week_over_week_channel_change(_channel_daily(spark, tables))


def cumulative_revenue_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and transactions to date per point of sale and channel."""
    return ru.cumulative_revenue_by_channel(_channel_daily(spark, tables))


def traffic_anomaly_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Days whose sessions stray far from the preceding four weeks."""
    return ru.traffic_anomaly_flags(_channel_daily(spark, tables))


def not_set_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of sessions with a missing source / medium or campaign per point of sale and day."""
    return ru.not_set_share(_event_dashboard(spark, tables))


def channel_rule_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, sessions and revenue decided by each channel rule."""
    return ru.channel_rule_hits(_event_dashboard(spark, tables))


def unclassified_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Source / medium values that no channel rule recognizes, with their totals."""
    return ru.unclassified_sources(traffic_report(spark, tables))


def duplicate_dashboard_keys(spark: SparkSession, tables: str, fetch_id: int | None = None) -> DataFrame:
    """Dashboard keys of one run that occur more than once."""
    return ru.duplicate_dashboard_keys(dashboard_export_from_pages(spark, tables, fetch_id))


def bad_report_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Exported rows with a date that is not a calendar date, per run and point of sale."""
    return ru.bad_report_dates(dashboard_fetch_history(spark, tables))


# ---------------------------------------------------------------- data quality


def late_event_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Arrival delay profile per property and event date."""
    return qa.late_event_profile(read_events(spark, tables))


def purchase_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase and refund events per transaction id, flagging double firing."""
    return qa.purchase_integrity(read_events(spark, tables))


def unregistered_property_events(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic of property ids that are not configured."""
    return qa.unregistered_property_events(read_events(spark, tables), read_properties(spark, tables))


def bot_client_detection(spark: SparkSession, tables: str, max_share: float = 0.05) -> DataFrame:
    """Client ids with more than ``max_share`` of all events."""
    return qa.bot_clients(read_events(spark, tables), max_share)


def dashboard_without_bots(spark: SparkSession, tables: str) -> DataFrame:
    """The event-based dashboard without the traffic of detected bot clients."""
    events = read_events(spark, tables)
    clean = qa.without_clients(events, qa.bot_clients(events))
    return dash.dashboard_from_events(clean, read_properties(spark, tables))


def campaign_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Campaign names that differ only in case or surrounding white space."""
    return qa.campaign_spelling_variants(read_events(spark, tables))


def source_medium_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Source / medium labels that differ only in letter case or surrounding white space."""
    return qa.label_spelling_variants(read_events(spark, tables), "source_medium")


def report_channel_daily_totals(spark: SparkSession, tables: str, fetch_id: int | None = None) -> DataFrame:
    """Daily sessions, transactions and revenue per point of sale and channel as one report run states them."""
    rows = dashboard_export_from_pages(spark, tables, fetch_id)
    t = qa.numeric_report_totals(rows, "r")
    return t.select("point_of_sale", "report_date", "channel_group",
                    F.col("r_sessions").cast("long").alias("sessions"),
                    F.col("r_transactions").cast("long").alias("transactions"),
                    F.col("r_revenue").alias("revenue"))


def events_report_reconciliation(spark: SparkSession, tables: str, fetch_id: int | None = None) -> DataFrame:
    """One report run next to the same report recomputed from events."""
    return qa.events_report_reconciliation(dashboard_export_from_pages(spark, tables, fetch_id),
                                           _event_dashboard(spark, tables))


def fetch_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """How each run restates the days of the previous run, per point of sale."""
    pages = read_pages(spark, tables)
    props = read_properties(spark, tables)
    run_times = dash.tag_property(pages.groupBy("fetch_id", "property_id").agg(
        F.max("fetched_at").alias("fetched_at")), props).select("fetch_id", "point_of_sale", "fetched_at")
    run_times = run_times.groupBy("fetch_id", "point_of_sale").agg(F.max("fetched_at").alias("fetched_at"))
    return qa.fetch_restatements(dashboard_fetch_history(spark, tables), run_times)


# ---------------------------------------------------------------- sessions


def engagement_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Bounce rate, events per session and session length per property, month and channel."""
    return se.engagement_by_channel(session_facts(spark, tables))


def daily_active_users_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct users per property, day and channel."""
    return se.daily_active_users_by_channel(session_facts(spark, tables))


def new_vs_returning_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of new and returning users per property, month and channel."""
    return se.new_vs_returning_by_channel(_shared_sessions(spark, tables))


def first_channel_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly retention by the month and channel of users' first session."""
    return se.first_channel_cohort_retention(_shared_sessions(spark, tables))


def checkout_funnel_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions reaching each checkout step per property, month and channel."""
    return se.checkout_funnel_by_channel(ev.session_facts(read_events(spark, tables), steps=True))


def landing_page_report(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions, purchases and revenue by landing page per property and channel."""
    return se.landing_page_report(ev.session_facts(read_events(spark, tables), landing=True))


def utm_source_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions whose landing URL tracking parameters disagree with the recorded source."""
    return se.utm_source_mismatch(ev.session_facts(read_events(spark, tables), landing=True))


def dashboard_drilldown(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Totals for every level of the dashboard, each user counted once per level, written as a table."""
    path = path or _work_dir(spark, "drilldown")
    se.drilldown(session_facts(spark, tables), read_properties(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- attribution


def _transactions(spark: SparkSession, tables: str):
    events = read_events(spark, tables)
    sessions = materialize(ev.session_facts(events))
    tx = materialize(at.transactions_with_sessions(ev.first_purchases(events), sessions))
    return tx, sessions


def _shared_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return materialize(ev.session_facts(read_events(spark, tables)))


def last_non_direct_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions and revenue credited to the last non-direct session within 90 days."""
    tx, sessions = _transactions(spark, tables)
    return at.credit_totals(at.last_non_direct_credit(tx, sessions))


def first_touch_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions and revenue credited to the buyer's first session."""
    tx, sessions = _transactions(spark, tables)
    return at.credit_totals(at.first_touch_credit(tx, sessions))


def markov_channel_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Channel removal effects of a first-order Markov chain over user journeys."""
    return at.markov_removal_effects(spark, at.journey_transitions(session_facts(spark, tables)))


def attribution_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase credit of the last non-direct, first touch and Markov models side by side."""
    return jo.attribution_comparison(*_transactions(spark, tables))


def conversion_paths(spark: SparkSession, tables: str) -> DataFrame:
    """The sequences of channels that lead to purchases within 90 days, with transactions, revenue and duration."""
    return jo.conversion_paths(*_transactions(spark, tables))


# ---------------------------------------------------------------- customers


def customer_value_by_acquisition(spark: SparkSession, tables: str) -> DataFrame:
    """Cumulative buyers, transactions and revenue by the month and channel of a person's first session."""
    events = read_events(spark, tables)
    return cu.customer_value_by_acquisition(*_transactions(spark, tables), events, cu.persons_of(events))


def order_facts(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """One row per order with buyer, source, value after refunds and place among the buyer's orders, written as a table."""
    events = read_events(spark, tables)
    orders = cu.order_facts(ev.first_purchases(events), ev.session_facts(events), events, cu.persons_of(events))
    path = path or _work_dir(spark, "orders")
    orders.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def campaign_audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many people each pair of campaigns reaches in common, across site and app."""
    return cu.campaign_overlap(session_facts(spark, tables), cu.persons_of(read_events(spark, tables)))


def open_cart_audience(spark: SparkSession, tables: str) -> DataFrame:
    """People who left a cart and haven't bought since on any device, with the customer ids to reach them."""
    events = read_events(spark, tables)
    return cu.open_carts(events, cu.persons_of(events))


# ---------------------------------------------------------------- approximate reports


def approx_daily_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct sessions per property, day and channel from mergeable sketches."""
    return sk.approx_daily_sessions(read_events(spark, tables))


def session_sketch_rollup(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Weekly and monthly distinct sessions merged from stored daily sketches, next to direct estimates."""
    path = rf.write_session_sketches(spark, tables, path or _work_dir(spark, "session-sketches"))
    return sk.session_rollup(read_events(spark, tables), spark.read.parquet(path)).select(
        "property_id", "channel_group", "period", "period_start", "sessions_merged", "sessions_direct")


def approx_users_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users per property, month and channel."""
    return sk.approx_users_by_channel(session_facts(spark, tables))


def approx_order_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Orders and approximate order value quantiles per property and channel."""
    return sk.approx_order_value_quantiles(ev.first_purchases(read_events(spark, tables)))


def heavy_hitter_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Source / medium values above 1 % of their property's events."""
    return sk.heavy_hitter_sources(read_events(spark, tables))


# ---------------------------------------------------------------- graph and models


def cross_device_user_stitching(spark: SparkSession, tables: str) -> DataFrame:
    """Client ids linked into persons through shared customer ids."""
    return gr.stitch_users(read_events(spark, tables))


def purchase_propensity(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase probability of sessions from May 2025 on, from a model trained on earlier sessions."""
    events = read_events(spark, tables)
    clean = qa.without_clients(events, qa.bot_clients(events))
    return mo.purchase_propensity(ev.session_facts(clean, event_counts=True))


def sessions_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next 28 days of sessions and revenue per point of sale and channel."""
    return mo.sessions_forecast(_channel_daily(spark, tables))


# ---------------------------------------------------------------- streaming and incremental refreshes

def _work_dir(spark: SparkSession, job: str) -> str:
    return scratch_folder(spark, job)


def _table_file(tables: str, name: str) -> str:
    return table_path(tables, name)


def dashboard_streaming_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The event-based dashboard maintained from the event stream (late events dropped)."""
    return sr.dashboard_streaming_refresh(spark, _table_file(tables, "traffic_events"), read_properties(spark, tables),
                                          _work_dir(spark, "dashboard-stream"))


def streaming_hourly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly orders and revenue per property and channel from the event stream."""
    return sr.streaming_hourly_revenue(spark, _table_file(tables, "traffic_events"), _work_dir(spark, "hourly-stream"))


def streaming_session_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Inactivity-gap windows per property and client from the event stream."""
    return ss.streaming_session_windows(spark, _table_file(tables, "traffic_events"), _work_dir(spark, "window-stream"))


def streaming_page_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard rows of each run and property, appended once its saved pages are decided."""
    return sp.streaming_page_ingest(spark, _table_file(tables, "report_pages"), read_properties(spark, tables),
                                    _work_dir(spark, "page-stream"))


def dashboard_incremental_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The event-based dashboard built run by run over monthly ``received_at`` cutoffs."""
    events = read_events(spark, tables)
    work = _work_dir(spark, "incremental")
    target, state = os.path.join(work, "dashboard"), os.path.join(work, "state")
    rf.incremental_refresh(spark, events, read_properties(spark, tables), target, state,
                           rf.monthly_cutoffs(spark, events))
    return rf.read_incremental_dashboard(spark, target)
