"""Analyses and correction reports against their plain-SQL statements, and the load of
extract files with one malformed file."""

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerstar.operators import cleanse
from ledgerstar.plans import analyses, analysis_sql, corrections, performance
from ledgerstar.plans.refresh import refresh_warehouse
from ledgerstar.plans.star import build_warehouse, read_star
from ledgerstar.plans.store import Warehouse
from ledgerstar.sources.raw import read_delivery_lines, read_raw_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {request.param}")
    wh = build_warehouse(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    star = read_star(wh)
    export = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    raw = read_raw_table(spark, folder, "orders")
    returns = spark.read.parquet(f"{folder}/returns_raw.parquet")
    frames = {
        "dim_customers": star.dim_customers,
        "dim_products": star.dim_products,
        "fact_orders": star.fact_orders,
        "returns_raw": returns,
        "sent": cleanse.repair_order_amounts(cleanse.parse_orders(raw)),
    }
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{export}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{export}/{name}/*.parquet')")
    return wh, star, raw, returns, con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    return v.normalize() if isinstance(v, Decimal) else v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


REPORTS = {
    "customer_performance": lambda wh, star, raw, returns: analyses.customer_performance(star, wh.stage),
    "sales_trend": lambda wh, star, raw, returns: analyses.sales_trend(star),
    "customer_retention": lambda wh, star, raw, returns: analyses.customer_retention(star),
    "products_bought_together": lambda wh, star, raw, returns: analyses.products_bought_together(star),
    "net_sales_after_returns": lambda wh, star, raw, returns: corrections.net_sales_after_returns(star, returns, wh.stage),
    "customer_segments": lambda wh, star, raw, returns: performance.customer_segments(star, wh.stage),
    "product_performance": lambda wh, star, raw, returns: performance.product_performance(star, returns, wh.stage),
    "sales_change_drivers": lambda wh, star, raw, returns: performance.sales_change_drivers(star),
    "restated_order_lines": lambda wh, star, raw, returns: corrections.restated_order_lines(star, raw, wh.stage),
}


@pytest.mark.parametrize("name", REPORTS)
def test_analysis_matches_sql(tables, name):
    *inputs, con = tables
    df = REPORTS[name](*inputs)
    want = con.execute(getattr(analysis_sql, f"{name.upper()}_SQL"))
    assert df.columns == [d[0] for d in want.description]
    assert _rows(df.collect()) == _rows(want.fetchall())


def test_malformed_file_costs_its_feed_one_delivery(spark, data_dir, scratch):
    """Later deliveries still load, and a second run changes nothing."""
    lines = read_delivery_lines(spark, os.path.join(data_dir, "sf0.001"))
    bad = F.when((F.col("delivery") == 2) & (F.col("line_no") == 2), F.lit("made-up broken line")).otherwise(F.col("line"))
    lines["products"] = lines["products"].withColumn("line", bad)
    wh = Warehouse(spark, scratch)
    steps = {(r["delivery"], r["ingest_layer"], r["ingest_table"]): r["step_status"] for r in refresh_warehouse(spark, lines, wh).collect()}
    assert steps[2, "bronze", "products"] == "FAILED"
    assert steps[2, "silver", "products"] == steps[2, "gold", "fact_orders"] == "SKIPPED"
    assert steps[1, "bronze", "products"] == steps[3, "bronze", "products"] == "SUCCESSFUL"
    names = {r["file_name"] for r in lines["products"].where("delivery = 2").select("file_name").distinct().collect()}
    assert any(name in e["err_message"] for e in wh.log("step_error") for name in names)
    before = wh.table_locations("gold.fact_orders")
    refresh_warehouse(spark, lines, wh)
    assert wh.table_locations("gold.fact_orders") == before
