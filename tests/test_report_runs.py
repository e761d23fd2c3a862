"""Archived report runs: coverage, publishing and version history, on report pages made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tests.test_pages import body, row, write_tables
from trafficlens.operators.dashboard import  union_properties
from trafficlens.plans import jobs
from trafficlens.sources.tables import ARCHIVE

BAD = '{"error": "quota"}'
WHOLE = body([row(campaign="x, y")])


def archive(spark, folder, pages):
    write_tables(spark, folder, pages, ARCHIVE)
    return folder


def test_coverage_names_every_configured_property(spark, scratch_dir):
    undecodable = body([row(), row(dims=2), row()])
    tables = archive(spark, scratch_dir, [
        (1, "p1", 0, 5, WHOLE), (1, "p2", 0, 5, WHOLE), (1, "other", 0, 5, BAD),
        (2, "p1", 0, 5, BAD), (3, "other", 0, 5, WHOLE), (4, "p1", 0, 5, undecodable), (4, "p2", 0, 1, WHOLE), (4, "p2", 2, 1, WHOLE)])
    got = {(r.fetch_id, r.property_id): (r.status, r.pages_saved, r.rows_kept, r.rows_dropped, r.publishable)
           for r in jobs.report_run_coverage(spark, tables).collect()}
    assert got == {
        (1, "p1"): ("complete", 1, 1, 0, True), (1, "p2"): ("complete", 1, 1, 0, True),
        (2, "p1"): ("failed", 1, 0, 0, False), (2, "p2"): ("missing", 0, 0, 0, False),
        (3, "p1"): ("missing", 0, 0, 0, False), (3, "p2"): ("missing", 0, 0, 0, False),
        (4, "p1"): ("partial", 1, 3, 2, False), (4, "p2"): ("partial", 2, 1, 0, False)}


def test_without_a_whole_run_nothing_is_published(spark, scratch_dir):
    tables = archive(spark, scratch_dir, [(1, "p1", 0, 5, WHOLE)])
    empty = jobs.publish_checked_export(spark, tables, out_dir=os.path.join(scratch_dir, "out"))
    assert empty.count() == 0 and not os.path.exists(os.path.join(scratch_dir, "out", "dashboard.csv"))


def test_rows_of_both_origins_stay(spark, scratch_dir):
    one = spark.createDataFrame([("a", 1), ("a", 1)], "x string, y int")
    other = spark.createDataFrame([(1, "a")], "y int, x string")
    assert [tuple(r) for r in union_properties(one, other).collect()] == [("a", 1)] * 3
