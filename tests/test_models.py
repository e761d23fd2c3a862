"""Approximate, graph, model and sessionization jobs checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.channels import classify_channel
from trafficlens.functions.cleaning import fill_not_set
from trafficlens.operators import events as ev
from trafficlens.operators import graph as gr
from trafficlens.operators import modeling as mo
from trafficlens.operators import sessionize as sz
from trafficlens.operators import sketches as sk
from trafficlens.plans import jobs
from trafficlens.sources.tables import read_events


def test_approx_daily_sessions_within_bounds(spark, tables_mid):
    events = read_events(spark, tables_mid)
    approx = {(r.property_id, r.report_date, r.channel_group): r.sessions_approx
              for r in jobs.approx_daily_sessions(spark, tables_mid).collect()}
    exact_df = (events.where(F.col("session_id").isNotNull() & ev.event_date_filter("event_ts"))
                .groupBy("property_id", F.date_format("event_ts", "yyyy-MM-dd").alias("d"),
                         classify_channel("source_medium").alias("c"))
                .agg(F.count_distinct("user_pseudo_id", "session_id").alias("n")))
    exact = {(r.property_id, r.d, r.c): r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        err = abs(approx[k] - n)
        assert err <= (0.05 * n if n >= 1000 else 50), (k, n, approx[k])


def test_merged_sketches_equal_direct_estimate(spark, tables_mid):
    sketches = sk.daily_session_sketches(read_events(spark, tables_mid))
    merged = {r.property_id: r.sessions_approx for r in sk.merge_session_sketches(sketches, "property_id").collect()}
    exact = {r.property_id: r.n for r in read_events(spark, tables_mid)
             .where(F.col("session_id").isNotNull() & ev.event_date_filter("event_ts"))
             .groupBy("property_id", classify_channel("source_medium").alias("c"))
             .agg(F.count_distinct("user_pseudo_id", "session_id").alias("n"))
             .groupBy("property_id").agg(F.sum("n").alias("n")).collect()}
    for p, n in exact.items():
        # A session seen under two channels is one distinct session after merging, so merged <= summed.
        assert 0.8 * n <= merged[p] <= n * 1.05


def test_approx_users_within_bounds(spark, tables_mid):
    sessions = jobs.session_facts(spark, tables_mid)
    exact = {(r.property_id, r.m, r.channel_group): r.n for r in sessions.groupBy(
        "property_id", F.date_format("start_ts", "yyyy-MM").alias("m"), "channel_group").agg(
        F.count_distinct("user_pseudo_id").alias("n")).collect()}
    approx = {(r.property_id, r.month, r.channel_group): r.users_approx
              for r in jobs.approx_users_by_channel(spark, tables_mid).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - n) <= (0.05 * n if n >= 1000 else 50) and approx[k] >= 0 for k, n in exact.items())


def test_order_value_quantiles_are_near_exact_rank(spark, tables_mid):
    fp = ev.first_purchases(read_events(spark, tables_mid)).withColumn(
        "channel_group", classify_channel("source_medium")).toPandas()
    got = {(r.property_id, r.channel_group): r for r in jobs.approx_order_value_quantiles(spark, tables_mid).collect()}
    for (p, c), g in fp.groupby(["property_id", "channel_group"]):
        values = sorted(float(v) for v in g["revenue"] if v is not None)
        row = got[(p, c)]
        assert row.orders == len(g)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - float(v)) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values))


def test_heavy_hitters_bounds(spark, tables_mid):
    events = read_events(spark, tables_mid).dropDuplicates(["event_id"]).withColumn(
        "sm", fill_not_set("source_medium")).toPandas()
    got = {(r.property_id, r.source_medium): r.events_approx for r in jobs.heavy_hitter_sources(spark, tables_mid).collect()}
    totals = events.groupby("property_id").size()
    counts = events.groupby(["property_id", "sm"]).size()
    for (p, s), n in counts.items():
        if n > 0.01 * totals[p]:
            assert (p, s) in got and n <= got[(p, s)] <= n + 0.001 * totals[p]
        if n < 0.009 * totals[p]:
            assert (p, s) not in got


def test_stitching_matches_union_find(spark, tables_mid):
    pdf = read_events(spark, tables_mid).where(F.col("user_id").isNotNull()).select(
        "user_pseudo_id", "user_id").distinct().toPandas()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, u in zip(pdf.user_pseudo_id, pdf.user_id):
        a, b = find(("c", c)), find(("u", u))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for c in set(pdf.user_pseudo_id):
        members[find(("c", c))].append(c)
    expected = {}
    for root, clients in members.items():
        customers = {u for c, u in zip(pdf.user_pseudo_id, pdf.user_id) if find(("c", c)) == root}
        for c in clients:
            expected[c] = (min(clients), len(clients), len(customers))
    got = {r.user_pseudo_id: (r.person_id, r.component_size, r.customer_ids)
           for r in jobs.cross_device_user_stitching(spark, tables_mid).collect()}
    assert got == expected


def test_chain_graph_needs_many_rounds(spark):
    # A path c0 - u0 - c1 - u1 - ... where the smallest id sits at one end.
    edges = [(f"c{i:02d}", f"u{i}") for i in range(12)] + [(f"c{i + 1:02d}", f"u{i}") for i in range(12)]
    df = spark.createDataFrame(edges, "client string, customer string")
    out = {r.client: r.person_id for r in gr.connected_clients(df).collect()}
    assert set(out.values()) == {"c00"} and len(out) == 13


def test_sessionize_matches_brute_force(spark):
    # Made-up timestamps around the 30-minute limit, hour borders and ties.
    base = dt.datetime(2025, 3, 1, 9, 50, 0)
    offsets = [0, 29 * 60, 59 * 60, 89 * 60 + 1, 89 * 60 + 1, 150 * 60, 180 * 60, 180 * 60 + 1800, 300 * 60]
    rows = [("p", "u1", i, base + dt.timedelta(seconds=o), "page_view") for i, o in enumerate(offsets)]
    rows += [("p", "u2", 100 + i, base + dt.timedelta(minutes=40 * i), "scroll") for i in range(5)]
    df = spark.createDataFrame(rows, "property_id string, user_pseudo_id string, event_id long, "
                                     "event_ts timestamp_ntz, event_name string")
    got = sorted((r.user_pseudo_id, str(r.window_start), r.events) for r in sz.activity_windows(df).collect())
    expected = []
    for user in ("u1", "u2"):
        ts = sorted((t, i) for p, u, i, t, _ in rows if u == user)
        start, count, prev = None, 0, None
        for t, _ in ts:
            if prev is not None and (t - prev).total_seconds() > 1800:
                expected.append((user, str(start), count))
                start, count = None, 0
            start = t if start is None else start
            count += 1
            prev = t
        expected.append((user, str(start), count))
    assert got == sorted(expected)


def test_propensity_auc(spark, tables_mid):
    scored = jobs.purchase_propensity(spark, tables_mid)
    labels = ev.session_facts(read_events(spark, tables_mid)).select(
        "user_pseudo_id", "session_id", (F.col("purchases") > 0).cast("double").alias("label"))
    rows = scored.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert mo.roc_auc(scored, labels) >= 0.62


def test_forecast_backtest_without_weekday_pattern(spark, tables_large):
    # The table's weekdays hardly differ, so a flat mean is the best guess there; the forecast must stay close to it.
    daily = jobs.channel_daily_totals(spark, tables_large)
    fc = mo.sessions_forecast(daily.where(F.col("report_date") <= "2025-05-31"), as_of="2025-05-31").toPandas()
    actual = daily.where((F.col("report_date") > "2025-05-31") & (F.col("report_date") <= "2025-06-28")).toPandas()
    assert len(fc) == fc[["point_of_sale", "channel_group"]].drop_duplicates().shape[0] * 28
    past = daily.where("report_date between '2025-05-04' and '2025-05-31'").toPandas()
    flat = (past.groupby(["point_of_sale", "channel_group"])["sessions"].sum() / 28).rename("flat").reset_index()
    fc = fc.merge(flat, on=["point_of_sale", "channel_group"], how="left").fillna({"flat": 0})
    merged = fc.merge(actual, left_on=["point_of_sale", "channel_group", "forecast_date"],
                      right_on=["point_of_sale", "channel_group", "report_date"], how="left").fillna({"sessions": 0})
    err = (merged.sessions_forecast - merged.sessions).abs().sum()
    flat_err = (merged.flat - merged.sessions).abs().sum()
    assert err < merged.sessions.abs().sum()
    assert err < 1.02 * flat_err


def test_running_day_does_not_change_the_forecast(spark):
    # Made-up totals: four full weeks, then a day that has only just begun.
    days = [(dt.date(2025, 6, 2) + dt.timedelta(i)) for i in range(29)]
    rows = [("Site", "Paid", str(d), 100 + d.weekday(), 10.0) for d in days[:-1]]
    schema = "point_of_sale string, channel_group string, report_date string, sessions long, revenue double"
    started = spark.createDataFrame([*rows, ("Site", "Paid", str(days[-1]), 1, 0.0)], schema)
    got = {r.forecast_date: r.sessions_forecast for r in mo.sessions_forecast(started, horizon=7).collect()}
    assert got == pytest.approx({str(days[-1] + dt.timedelta(i)): 100.0 + i for i in range(7)})


def test_journey_neighbours_match_full_history_window(spark, tables_mid):
    from pyspark.sql import Window

    from trafficlens.operators import attribution as at

    sessions = jobs.session_facts(spark, tables_mid)
    got = at.neighbour_sessions(sessions).select("user_pseudo_id", "session_id", "prev_channel", "is_last")
    w = Window.partitionBy("user_pseudo_id").orderBy("start_ts", "session_id")
    ref = sessions.select("user_pseudo_id", "session_id", F.lag("channel_group").over(w).alias("prev_channel"),
                          F.lead("session_id").over(w).isNull().alias("is_last"))
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_markov_credit_shares(spark, tables_mid):
    rows = jobs.markov_channel_attribution(spark, tables_mid).collect()
    assert rows and abs(sum(r.credit_share for r in rows) - 1.0) < 1e-9
    assert all(0.0 <= r.removal_effect <= 1.0 for r in rows)
