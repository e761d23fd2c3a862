"""Credit models, conversion paths and customer values against their laws and brute-force versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests.conftest import duckdb_rows
from trafficlens.operators import attribution as at
from trafficlens.operators import journeys as jo
from trafficlens.plans import jobs
from trafficlens.plans.sql import reference_sql


def markov_shares(sessions, sold):
    """Share of each channel in each session of ``sold``, by following journeys step by step.

    ``sessions``: client, start, session id, channel.
    """
    journeys, by_client = [], defaultdict(list)
    for client, start, session_id, channel in sessions:
        by_client[client].append((start, session_id, channel))
    for client, visits in by_client.items():
        steps = []
        for _, session_id, channel in sorted(visits):
            steps.append(channel)
            if (client, session_id) in sold:
                journeys.append((steps, (client, session_id)))
                steps = []
        if steps:
            journeys.append((steps, None))
    counts = defaultdict(lambda: defaultdict(int))
    for steps, sale in journeys:
        for a, b in zip(["start", *steps], [*steps, "sale" if sale else "none"]):
            counts[a][b] += 1

    def conversion(without=None):
        reached, total = {"start": 1.0}, 0.0
        for _ in range(3000):
            following = defaultdict(float)
            for state, p in reached.items():
                for to, n in counts[state].items():
                    if to == "sale":
                        total += p * n / sum(counts[state].values())
                    elif to not in ("none", without):
                        following[to] += p * n / sum(counts[state].values())
            reached = following
        return total

    base = conversion()
    effect = {c: 1 - conversion(c) / base for c in {s[3] for s in sessions}} if base else {}
    return {sale: {c: effect[c] / sum(effect[x] for x in set(steps)) for c in set(steps)} for steps, sale in journeys if sale}


def test_models_side_by_side(spark, tables_mid):
    got = {(r.property_id, r.month, r.channel_group): r for r in jobs.attribution_comparison(spark, tables_mid).collect()}
    for name in ("last_non_direct", "first_touch"):
        _, rows = duckdb_rows(tables_mid, reference_sql(f"{name}_attribution"))
        expected = {tuple(r[:3]): (r[3], r[4] or 0) for r in rows}
        assert {k: (r[f"{name}_transactions"], r[f"{name}_revenue"]) for k, r in got.items() if r[f"{name}_transactions"]} == expected
    _, sessions = duckdb_rows(tables_mid, f"SELECT user_pseudo_id, start_ts, session_id, channel_group FROM ({reference_sql('session_facts')})")
    _, orders = duckdb_rows(tables_mid, "SELECT property_id, strftime(ordered_at, '%Y-%m'), user_pseudo_id, session_id, revenue "
                                        f"FROM ({reference_sql('order_facts')}) WHERE session_id IS NOT NULL")
    shares = markov_shares(sessions, {(o[2], o[3]) for o in orders})
    expected = defaultdict(lambda: [0.0, 0.0])
    for prop, month, client, session_id, revenue in orders:
        for channel, share in shares[client, session_id].items():
            expected[prop, month, channel][0] += share
            expected[prop, month, channel][1] += share * float(revenue)
    for key in set(got) | set(expected):
        row = (got[key].markov_transactions, got[key].markov_revenue)
        assert row == pytest.approx(expected[key], abs=1e-6), key
    totals = defaultdict(lambda: [0, 0, 0])
    for (prop, month, _), r in got.items():
        for i, model in enumerate(("last_non_direct", "first_touch", "markov")):
            totals[prop, month][i] += r[f"{model}_transactions"]
    assert all(t == pytest.approx([t[0]] * 3) for t in totals.values())


def test_path_order_lookback_and_ties(spark):
    t0 = dt.datetime(2025, 4, 1, 12)
    day = dt.timedelta(days=1)
    # Sessions made up for the test: two start with the purchase's session, one exactly 90 days before, one earlier.
    visits = [("u", 1, t0 - 91 * day, "CRM"), ("u", 2, t0 - 90 * day, "Paid"), ("u", 3, t0 - 40 * day, "Paid"),
              ("u", 4, t0 - 39 * day, "Blog"), ("u", 5, t0, "Direct"), ("u", 6, t0, "Organic"), ("u", 7, t0, "Direct"),
              ("u", 8, t0 + day, "Referral"), ("v", 1, t0, "Paid")]
    sessions = spark.createDataFrame(visits, "user_pseudo_id string, session_id long, start_ts timestamp_ntz, channel_group string")
    tx = spark.createDataFrame([("a", "u", 5, "p", 10, "2025-04", t0, "Direct"), ("b", "v", 1, "p", None, "2025-04", t0, "Paid")],
                               "transaction_id string, user_pseudo_id string, session_id long, property_id string, revenue int, "
                               "month string, purchase_start_ts timestamp_ntz, purchase_channel string")
    got = {r.path: (r.transactions, int(r.revenue), r.mean_sessions, r.mean_days) for r in jo.conversion_paths(tx, sessions).collect()}
    assert got == {"Paid > Blog > Organic > Direct": (1, 10, 6.0, 90.0), "Paid": (1, 0, 1.0, 0.0)}


def test_paths_add_up_to_all_credited_transactions(spark, tables_mid):
    def totals(rows):
        out = defaultdict(lambda: [0, 0])
        for r in rows:
            out[r.property_id][0] += r.transactions
            out[r.property_id][1] += r.revenue or 0
        return dict(out)

    assert totals(jobs.conversion_paths(spark, tables_mid).collect()) == totals(jobs.last_non_direct_attribution(spark, tables_mid).collect())


def test_every_transaction_counts_once_over_all_cohorts(spark, tables_mid):
    rows = jobs.customer_value_by_acquisition(spark, tables_mid).collect()
    last = {}
    for r in rows:
        key = r.cohort_month, r.first_channel
        last[key] = max(last.get(key, r), r, key=lambda x: x.months_after)
    tx, _ = jobs._transactions(spark, tables_mid)
    assert sum(r.transactions for r in last.values()) == tx.count()


def test_no_sales_and_no_sessions(spark, tables_small):
    tx, sessions = jobs._transactions(spark, tables_small)
    for some in (sessions, sessions.limit(0)):
        assert jo.attribution_comparison(tx.limit(0), some).count() == 0
        assert jo.conversion_paths(tx.limit(0), some).count() == 0
    assert at.credit_totals(at.first_touch_credit(tx, sessions)).count() > 0


def test_session_rollup_is_close_to_exact_counts(spark, tables_mid):
    got = {tuple(r[:4]): (r.sessions_merged, r.sessions_direct) for r in jobs.session_sketch_rollup(spark, tables_mid).collect()}
    exact = {}
    for period in ("week", "month"):
        channel = reference_sql("classify_channel")
        _, rows = duckdb_rows(tables_mid, f"""
            SELECT property_id, c.channel_group, '{period}', CAST(date_trunc('{period}', event_ts) AS DATE),
                   count(DISTINCT (user_pseudo_id, session_id))
            FROM traffic_events e JOIN ({channel}) c ON c.source_medium IS NOT DISTINCT FROM e.source_medium
            WHERE session_id IS NOT NULL AND event_ts >= '2025-01-01' GROUP BY ALL""")
        exact |= {tuple(r[:4]): r[4] for r in rows}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert all(abs(x - n) <= (0.05 * n if n >= 1000 else 50) for x in got[key]), key
