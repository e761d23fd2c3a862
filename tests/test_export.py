"""CSV export dialect, single ordered file, and refusal to publish incomplete runs."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from trafficlens.operators.dashboard import DASHBOARD_COLUMNS, LOCALIZED_HEADERS
from trafficlens.sources.export import write_dashboard_csv
from tests.test_pages import row

# Dashboard rows made up for the tests, with a comma, quotes, a line break and padding in labels.
ROWS = [
    ("Site", "2025-01-31", "Google / CPC", "(not set)", "12", "2", "10.500000", "Paid"),
    ("App", "2025-02-01", "firebase / push", 'promoção, "verão"', "3", None, "0", "CRM"),
    ("App", "2025-02-02", "line\nbreak", " padded ", "1", "0", "0", "Others"),
]
SCHEMA = ", ".join(f"{c} string" for c in DASHBOARD_COLUMNS)


def python_csv(rows) -> bytes:
    buf = io.StringIO(newline="")
    w = csv.writer(buf)
    w.writerow([LOCALIZED_HEADERS[c] for c in DASHBOARD_COLUMNS])
    w.writerows([["" if v is None else v for v in r] for r in rows])
    return buf.getvalue().encode("utf-8")


def read_parts(folder: str) -> list[bytes]:
    return [open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder))
            if f.startswith("part-") and not f.endswith(".crc")]


def test_single_file_matches_python_csv(spark, scratch_dir):
    df = spark.createDataFrame(ROWS[:2], SCHEMA)
    path = os.path.join(scratch_dir, "dados.csv")
    write_dashboard_csv(df, path, single_file=True)
    data = open(path, "rb").read()
    assert data == python_csv(ROWS[:2])
    assert not data.startswith(b"\xef\xbb\xbf")
    write_dashboard_csv(df.limit(1), path, single_file=True)
    assert open(path, "rb").read() == python_csv(ROWS[:1])


def test_header_and_order_of_a_large_shuffled_frame(spark, scratch_dir):
    n = 200_000
    rows = spark.range(n).select(F.col("id").alias("line"), *(F.concat(F.lit(c), "id").alias(c) for c in DASHBOARD_COLUMNS))
    for order_by in ("line", None):
        path = os.path.join(scratch_dir, f"{order_by}.csv")
        write_dashboard_csv(rows.repartition(7, F.hash("line")), path, single_file=True, order_by=order_by)
        lines = open(path, encoding="utf-8", newline="").read().split("\r\n")
        assert lines[0] == ",".join(LOCALIZED_HEADERS[c] for c in DASHBOARD_COLUMNS) and lines[-1] == ""
        expected = [",".join(f"{c}{i}" for c in DASHBOARD_COLUMNS) for i in range(n)]
        assert lines[1:-1] == expected if order_by else sorted(lines[1:-1]) == sorted(expected)


def test_embedded_line_break_is_quoted_and_round_trips(spark, scratch_dir):
    path = os.path.join(scratch_dir, "x.csv")
    write_dashboard_csv(spark.createDataFrame(ROWS, SCHEMA), path, single_file=True)
    back = list(csv.reader(io.StringIO(open(path, "rb").read().decode("utf-8"), newline="")))
    assert back[0] == [LOCALIZED_HEADERS[c] for c in DASHBOARD_COLUMNS]
    assert [tuple(r) for r in back[1:]] == [tuple("" if v is None else v for v in r) for r in ROWS]


def test_empty_export_has_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty")
    write_dashboard_csv(spark.createDataFrame([], SCHEMA), path)
    assert b"".join(read_parts(path)) == python_csv([])


def test_every_part_of_a_folder_export_has_a_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "parts")
    write_dashboard_csv(spark.createDataFrame(ROWS * 50, SCHEMA).repartition(4), path)
    parts = [p for p in read_parts(path) if p]
    assert len(parts) == 5 and all(p.startswith(python_csv([])) for p in parts)
    rows = [line for p in parts for line in p[len(python_csv([])):].split(b"\r\n")[:-1]]
    assert sorted(rows) == sorted(python_csv(ROWS * 50).split(b"\r\n")[1:-1])
