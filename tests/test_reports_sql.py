"""Every star report against its plain-SQL statement, run by DuckDB over the same gold
Parquet files the reports read."""

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from ledgerstar.plans import reports
from ledgerstar.plans.report_sql import REPORT_SQL
from ledgerstar.plans.star import build_warehouse, read_star

APPROXIMATE = {"approx_sales_by_country": ("total_customers_ordered", "total_orders", "total_products_ordered")}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def gold(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {request.param}")
    wh = build_warehouse(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    star = read_star(wh)
    export = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    for table in ("dim_customers", "dim_products", "fact_orders"):
        # One file per table, written by Spark, so an empty table still has its schema.
        getattr(star, table).coalesce(1).write.parquet(f"{export}/{table}")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{export}/{table}/*.parquet')")
    return star, con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(gold, name):
    star, con = gold
    df = getattr(reports, name)(star)
    got = [tuple(r) for r in df.collect()]
    result = con.execute(REPORT_SQL[name])
    cols = [d[0] for d in result.description]
    want = [tuple(r) for r in result.fetchall()]
    assert df.columns == cols
    if name in APPROXIMATE:
        idx = [cols.index(c) for c in APPROXIMATE[name]]
        got_by_key = {r[0]: r for r in got}
        assert set(got_by_key) == {r[0] for r in want}
        for w in want:
            g = got_by_key[w[0]]
            for i, (a, b) in enumerate(zip(g, w)):
                if i in idx:
                    assert abs(a - b) <= 0.05 * b, (name, cols[i])
                else:
                    assert _norm(a) == _norm(b), (name, cols[i])
        return
    assert _rows(got) == _rows(want)
