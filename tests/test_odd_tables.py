"""Every job of the catalogue runs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from tests.conftest import data_root
from trafficlens.plans import jobs

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def test_catalogue_is_complete():
    assert len(JOBS) >= 64


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, name):
    tables = os.path.join(data_root(), "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    df = getattr(jobs, name)(spark, tables)
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert all(len(r) == len(df.columns) for r in rows)
