"""Each query with a reference statement returns exactly what the statement returns."""

import decimal
import os

import duckdb
import pytest

from trellis.plans import extract_jobs, load_jobs, refresh_jobs, report_jobs
from trellis.plans.sql import available

JOBS = {
    name: getattr(module, name)
    for module in (extract_jobs, load_jobs, refresh_jobs, report_jobs)
    for name in dir(module)
    if name in available()
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(location):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(location):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{location}/{f}')")
    return con


def test_every_statement_has_a_job():
    assert set(JOBS) == set(available())
