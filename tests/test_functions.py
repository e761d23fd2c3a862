"""Hand-derived cases for label filling, channel rules, metric validity and date slicing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.channels import CHANNELS, DEFAULT_RULES, classify_channel, matching_rule, rules_from_spec
from trafficlens.functions.cleaning import (fill_not_set, format_report_date, is_calendar_date, parse_float,
                                            parse_int64, rejection_reason, valid_row_condition)

CHANNEL_CASES = [
    (None, "Not Set", 1), ("", "Not Set", 1), ("(not set)", "Not Set", 1), ("(NOT SET)", "Not Set", 1),
    ("None", "Not Set", 1), ("(direct) / (none)", "Direct", 2), ("insider insite (Direct) / (None)", "Direct", 2),
    ("Insider / InSite", "Organic", 3), ("insite / insider_cpc", "Organic", 3), ("insider / cpc", "CRM", 4),
    ("pushnews / insite", "CRM", 4), ("firebase / whatsapp", "CRM", 4), ("insite / display", "Others", 5),
    ("emkt / organic", "Others", 5), ("whatsapp / paid", "Others", 5), ("Google / CPC", "Paid", 6),
    ("network / display", "Paid", 6), ("unpaid / organic", "Paid", 6), ("google / organic", "Organic", 7),
    ("organic.example / referral", "Organic", 7), ("blog / referral", "Referral", 8), ("blog / post", "Blog", 9),
    ("(not set) / (not set)", "Others", 10), ("(direct)/(none)", "Others", 10), ("(none)", "Others", 10),
    (" ", "Others", 10), ("newsletter / email", "Others", 10), (" none", "Others", 10),
    # Full Unicode case mapping: the dotted capital I lowers to 'i' plus a combining dot.
    ("İnsider / push", "Others", 10), ("ＣＰＣ", "Others", 10),
]


def test_channel_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in CHANNEL_CASES], "s string")
    got = df.select("s", classify_channel("s").alias("ch"), matching_rule("s").alias("rule")).collect()
    assert [(r.s, r.ch, r.rule) for r in got] == CHANNEL_CASES


def test_channel_is_one_of_eight_and_ascii_case_free(spark):
    df = spark.createDataFrame([(c[0],) for c in CHANNEL_CASES] + [("GOOGLE / ORGANIC",), ("BLOG / x",)], "s string")
    out = df.select(classify_channel("s").alias("a"), classify_channel(F.upper("s")).alias("b"),
                    classify_channel(F.lower("s")).alias("c")).collect()
    for r in out:
        assert r.a in CHANNELS
    ascii_rows = df.where(~F.col("s").rlike("[^\\x00-\\x7f]") | F.col("s").isNull()).select(
        classify_channel("s").alias("a"), classify_channel(F.upper("s")).alias("b")).collect()
    assert all(r.a == r.b for r in ascii_rows)


def test_custom_rules_equal_builtin(spark):
    spec = [(r.test, r.terms, r.channel) for r in DEFAULT_RULES]
    df = spark.createDataFrame([(c[0],) for c in CHANNEL_CASES], "s string")
    a = df.select(classify_channel("s").alias("x")).collect()
    b = df.select(classify_channel("s", rules_from_spec(spec), "Others").alias("x")).collect()
    assert a == b


def test_custom_rules_other_definitions(spark):
    rules = rules_from_spec([("contains_any", ["FACEBOOK", "instagram"], "Social"),
                             ("equals_any", ["(not set)"], "Unknown"),
                             ("contains_all", ["google", "cpc"], "Search Ads")])
    df = spark.createDataFrame([("Facebook / social",), (None,), ("google / cpc",), ("google / organic",)], "s string")
    got = [r.x for r in df.select(classify_channel("s", rules, "Rest").alias("x")).collect()]
    assert got == ["Social", "Unknown", "Search Ads", "Rest"]
    with pytest.raises(ValueError):
        rules_from_spec([("startswith", ["a"], "A")])


def test_fill_is_idempotent_and_case_sensitive(spark):
    df = spark.createDataFrame([(None,), ("",), ("(NOT SET)",), (" ",), ("x",)], "s string")
    once = df.select(fill_not_set("s").alias("s"))
    twice = once.select(fill_not_set("s").alias("s"))
    assert [r.s for r in once.collect()] == ["(not set)", "(not set)", "(NOT SET)", " ", "x"]
    assert once.collect() == twice.collect()


VALIDITY_CASES = [
    ("1", "0", True), ("0", "0.01", True), ("0", "0", False), ("-1", "5", True), ("3", "-5", True),
    ("0", "-5", False), ("3", "abc", False), ("3", "", False), ("3", None, False), ("3", "1,5", False),
    (None, "5", False), ("1.0", "5", False), ("1e3", "5", False), (" 7 ", "0", True), ("0", "NaN", False),
    ("2", "NaN", True), ("0", "inf", True), ("0", "1e-9", True), ("0", "1d", False), ("0", "-Infinity", False),
    ("99999999999999999999", "5", False), ("+4", "0", True),
]


def test_validity(spark):
    df = spark.createDataFrame([(s, r) for s, r, _ in VALIDITY_CASES], "sessions string, revenue string")
    got = [r.v for r in df.select(valid_row_condition("sessions", "revenue", None).alias("v")).collect()]
    assert got == [k for _, _, k in VALIDITY_CASES]


def test_fewer_than_three_metrics_is_invalid(spark):
    df = spark.createDataFrame([("5", "5", 2, "missing_metric"), ("x", "5", 3, "bad_sessions"),
                                ("5", "x", 3, "bad_revenue"), ("0", "0", 3, "inactive"), ("1", "0", 3, None)],
                               "sessions string, revenue string, n_metrics int, expected string")
    out = df.select(valid_row_condition().alias("v"), rejection_reason().alias("why"), "expected").collect()
    assert [r.why for r in out] == [r.expected for r in out]
    assert [r.v for r in out] == [False, False, False, False, True]


def test_number_parsers(spark):
    df = spark.createDataFrame([(" -12 ",), ("+3",), ("1.5",), ("nan",), ("-INF",), (".5",), ("5.",), ("1E+2",)], "x string")
    out = df.select(parse_int64("x").alias("i"), parse_float("x").alias("f")).collect()
    assert [r.i for r in out] == [-12, 3, None, None, None, None, None, None]
    f = [r.f for r in out]
    assert f[0] == -12 and f[1] == 3 and f[2] == 1.5 and f[3] != f[3] and f[4] == float("-inf")
    assert f[5:] == [0.5, 5.0, 100.0]


DATE_CASES = [("20250131", "2025-01-31"), ("20251340", "2025-13-40"), ("2025013112", "2025-01-31"),
              ("202501", "2025-01-"), ("", "--")]


def test_report_date_slicing(spark):
    df = spark.createDataFrame(DATE_CASES, "raw string, expected string")
    out = df.select(format_report_date("raw").alias("d"), "expected").collect()
    assert all(r.d == r.expected for r in out)


def test_calendar_date_check(spark):
    df = spark.createDataFrame([("2025-01-31", True), ("2025-13-40", False), ("--", False),
                                ("2024-02-29", True), ("2025-02-29", False), ("2025-1-01", False)], "d string, ok boolean")
    assert all(r.v == r.ok for r in df.select(is_calendar_date("d").alias("v"), "ok").collect())
