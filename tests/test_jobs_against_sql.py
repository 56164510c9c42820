"""Every job compared, as a multiset of rows, with the DuckDB statement that states its result."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest

from closequarters.plans import jobs
from closequarters.plans.jobs_sql import duckdb_statements

TABLES = ("position_reports", "csv_lines", "type_overrides", "sea_areas")
STATEMENTS = duckdb_statements()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, dt.datetime):
        return int(v.replace(tzinfo=dt.timezone.utc).timestamp()) if v.tzinfo is None else int(v.timestamp())
    if isinstance(v, dt.date):
        return int(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_statement(spark, folder, duck, name):
    got = getattr(jobs, f"{name}_job")(spark, folder)
    cols = got.columns
    spark_rows = Counter(tuple(_norm(r[c]) for c in cols) for r in got.collect())
    frame = duck.execute(STATEMENTS[name]).fetchdf()
    duck_rows = Counter(tuple(_norm(v) for v in row) for row in frame[cols].itertuples(index=False))
    assert spark_rows == duck_rows
