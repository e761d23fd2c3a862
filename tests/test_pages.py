"""Paging walk, abort rule and page parsing on small hand-built report pages.

The pages below are made up for the tests: JSON bodies shaped like saved
responses of the reporting service, including truncated and error bodies.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from trafficlens.operators.dashboard import dashboard_from_pages
from trafficlens.sources import pages as pg
from trafficlens.sources.tables import read_pages, read_properties


def row(date="20250131", source="google / cpc", campaign="brand", sessions="1", transactions="0", revenue="0",
        dims=3):
    d = [{"value": date}, {"value": source}, {"value": campaign}][:dims]
    return {"dimension_values": d, "metric_values": [{"value": sessions}, {"value": transactions}, {"value": revenue}]}


def body(rows, total=None):
    doc = {"row_count": total if total is not None else len(rows), "metadata": {"currency_code": "BRL"}}
    if rows:
        doc["rows"] = rows
    return json.dumps(doc)


def write_tables(spark, folder, pages, table="report_pages"):
    """``pages``: (fetch_id, property_id, offset, limit, payload) tuples; written with two properties."""
    os.makedirs(folder, exist_ok=True)
    t0 = dt.datetime(2025, 3, 1, 10, 0, 0)
    spark.createDataFrame(
        [(f, p, o, lim, t0 + dt.timedelta(seconds=i), pl) for i, (f, p, o, lim, pl) in enumerate(pages)],
        "fetch_id bigint, property_id string, page_offset bigint, page_limit int, fetched_at timestamp_ntz, payload string",
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
    spark.createDataFrame([("p1", "Site", 0), ("p2", "App", 1)],
                          "property_id string, point_of_sale string, property_order int").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(folder, "analytics_properties.parquet"))


def pages_of(n_rows_or_failed, limit=2, prop="p1", fetch=1):
    out = []
    for offset, n in n_rows_or_failed:
        payload = '{"error": "timeout after 60 s"}' if n is None else body([row() for _ in range(n)])
        out.append((fetch, prop, offset, limit, payload))
    return out


WALK_CASES = [
    ([(0, 2), (2, 1)], [0, 2]),
    ([(0, 2), (2, 2), (4, 0)], [0, 2, 4]),
    ([(0, 1), (2, 2)], [0]),
    ([(0, 2), (2, None), (4, 1)], [0]),
    ([(0, None), (2, 1)], []),
    ([(0, 2), (4, 1)], [0]),
]


def test_paging_walk(spark, scratch_dir):
    for i, (pages, expected) in enumerate(WALK_CASES):
        folder = os.path.join(scratch_dir, f"case{i}")
        write_tables(spark, folder, pages_of(pages))
        kept = pg.assemble_pages(pg.page_table(read_pages(spark, folder)))
        assert sorted(r.page_offset for r in kept.collect()) == expected, (pages, expected)


def test_page_saved_twice_counts_once_and_failures_stay_in_their_property(spark, scratch_dir):
    pages = pages_of([(0, 2), (2, 1)]) + pages_of([(0, 2)]) + pages_of([(0, 2), (2, None)], prop="p2")
    write_tables(spark, scratch_dir, pages)
    p = read_pages(spark, scratch_dir)
    meta = pg.page_table(p)
    assert meta.count() == 4
    audit = {(r.property_id, r.page_offset): (r.n_rows, r.failed, r.kept) for r in pg.page_audit(meta).collect()}
    assert audit == {("p1", 0): (2, False, True), ("p1", 2): (1, False, True),
                     ("p2", 0): (2, False, True), ("p2", 2): (0, True, False)}
    dash = dashboard_from_pages(p, read_properties(spark, scratch_dir), 1).collect()
    assert sorted(r.point_of_sale for r in dash) == ["App"] * 2 + ["Site"] * 3


def test_abort_rule(spark, scratch_dir):
    # p1: a valid row with two dimensions aborts the rest of p1 from that row on, across pages.
    p1_page0 = body([row(sessions="1"), row(sessions="0", revenue="0"), row(sessions="2", dims=2)], total=5)
    p1_page1 = body([row(sessions="3"), row(sessions="4")], total=5)
    # p2: the same defect on an invalid row aborts nothing; a full page of invalid rows does not end paging.
    p2_page0 = body([row(sessions="0", dims=2), row(sessions="x"), row(sessions="0")], total=4)
    p2_page1 = body([row(sessions="5", date=None)], total=4)
    write_tables(spark, scratch_dir, [(1, "p1", 0, 3, p1_page0), (1, "p1", 3, 3, p1_page1),
                                      (1, "p2", 0, 3, p2_page0), (1, "p2", 3, 3, p2_page1)])
    p = read_pages(spark, scratch_dir)
    survived = sorted((r.property_id, r.page_offset, r.position) for r in pg.isolated_rows(p).collect())
    assert survived == [("p1", 0, 0), ("p1", 0, 1), ("p2", 0, 0), ("p2", 0, 1), ("p2", 0, 2)]
    generic = sorted((r.property_id, r.page_offset, r.position)
                     for r in pg.isolate_failures(pg.kept_rows(p)).collect())
    assert generic == survived
    dash = dashboard_from_pages(p, read_properties(spark, scratch_dir), 1).collect()
    assert [(r.point_of_sale, r.sessions) for r in dash] == [("Site", "1")]


def test_failed_payload_kinds(spark, scratch_dir):
    ok = body([row()])
    pages = [(1, "p1", 0, 5, ok), (2, "p1", 0, 5, ok[:40]), (3, "p1", 0, 5, ""), (4, "p1", 0, 5, None),
             (5, "p1", 0, 5, '{"error": "quota"}'), (6, "p1", 0, 5, "[1, 2]"), (7, "p1", 0, 5, '{"error": null}')]
    write_tables(spark, scratch_dir, pages)
    scanned = {r.fetch_id: r for r in pg.scan_report_pages(read_pages(spark, scratch_dir)).collect()}
    assert {k: v.failed for k, v in scanned.items()} == {1: False, 2: True, 3: True, 4: True, 5: True, 6: True, 7: False}
    assert scanned[1].rows[0].metric_values[0].value == "1" and scanned[1].row_count == 1
    assert scanned[5].error == "quota" and scanned[5].rows is None
    assert scanned[7].rows is None and scanned[7].row_count is None


def test_completeness_and_decision(spark, scratch_dir):
    pages = (pages_of([(0, 2), (2, 1)], fetch=1) + pages_of([(0, 2), (4, 1)], fetch=2)
             + pages_of([(0, 2), (2, 2)], fetch=3))
    write_tables(spark, scratch_dir, pages)
    meta = pg.page_table(read_pages(spark, scratch_dir))
    comp = {r.fetch_id: (r.gap, r.complete) for r in pg.page_completeness(meta).collect()}
    assert comp[2] == (True, False)
    assert comp[3][0] is False
    decided = sorted(r.fetch_id for r in pg.decided_runs(meta).collect())
    assert decided == [1, 2]
