"""Physical-plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import re

import pytest

from trafficlens.plans import jobs


def executed_plan(df) -> str:
    df.limit(1).collect()
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return [ln for ln in plan.splitlines() if re.search(r"\bExchange hashpartitioning", ln)]


@pytest.mark.parametrize("name", ["traffic_report", "dashboard_export_from_events", "session_facts",
                                  "dashboard_export_from_pages", "last_non_direct_attribution",
                                  "approx_daily_sessions", "heavy_hitter_sources"])
def test_no_python_in_plans(spark, tables_small, name):
    plan = executed_plan(getattr(jobs, name)(spark, tables_small))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_date_bounds_reach_the_scan(spark, tables_small):
    df = jobs.traffic_report(spark, tables_small, "2025-02-01", "2025-02-28")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans and all("PushedFilters" in s and "GreaterThanOrEqual(event_ts" in s for s in scans)
    assert all("page_location" not in s and "received_at" not in s for s in scans)


def test_report_deduplicates_only_revenue_events(spark, tables_small):
    plan = executed_plan(jobs.traffic_report(spark, tables_small))
    by_event = [ln for ln in exchanges(plan) if "hashpartitioning(event_id" in ln]
    assert len(by_event) == 1
    assert len(exchanges(plan)) == 4


def test_session_facts_shuffle_layout(spark, tables_small):
    plan = executed_plan(jobs.session_facts(spark, tables_small))
    ex = exchanges(plan)
    assert len(ex) == 2
    assert any("event_id" in ln for ln in ex)


def test_dashboard_join_is_broadcast(spark, tables_small):
    plan = executed_plan(jobs.dashboard_export_from_events(spark, tables_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name,passes", [("filter_valid_rows", 2), ("report_page_ingest", 2), ("scan_report_pages", 2)])
def test_payloads_are_parsed_once_a_pass(spark, tables_small, name, passes):
    # One pass chooses a copy of each page, the other reads the rows.
    plan = getattr(jobs, name)(spark, tables_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == passes
