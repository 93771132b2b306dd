"""The Spark loads against a plain-Python model of the same rules, delivery by
delivery, on the small table set and on the copy with odd rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ledgerstar.plans.refresh import data_quality_report, step_report
from ledgerstar.plans.star import build_warehouse
from tests.brute_force import Model

SETS = ["sf0.001", "odd"]


def _raw(folder):
    return {
        kind: pq.read_table(os.path.join(folder, f"{kind}_raw.parquet")).to_pylist()
        for kind in ("customers", "products", "orders")
    }


@pytest.fixture(scope="module", params=SETS)
def built(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {request.param}")
    wh = build_warehouse(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return wh, Model().run(_raw(folder))


def _rows(df, drop=()):
    return [tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect()]


def test_silver_customers_and_products(built):
    wh, model = built
    for kind, cols in (("customers", 8), ("products", 5)):
        got = sorted(_rows(wh.read(f"silver.{kind}"), drop=("dwh_create_date",)), key=repr)
        want = sorted((tuple(r.values())[:cols] for r in model.silver[kind].values()), key=repr)
        assert got == want, kind


def test_silver_orders(built):
    wh, model = built
    cols = ["order_id", "customer_id", "product_id", "order_date", "shipping_date", "gross_sales", "net_sales",
            "quantity", "discount", "profit", "unit_price", "dwh_row_hash"]
    got = sorted(_rows(wh.read("silver.orders").select(*cols)), key=repr)
    want = sorted((tuple(r[c] for c in cols) for r in model.silver_orders), key=repr)
    assert got == want


def test_dimensions_keep_stable_keys(built):
    wh, model = built
    got = {r["customer_id"]: r.asDict() for r in wh.read("gold.dim_customers").collect()}
    assert got == model.dims["customers"]
    got = {r["product_id"]: r.asDict() for r in wh.read("gold.dim_products").collect()}
    assert got == model.dims["products"]


def test_fact_orders(built):
    wh, model = built
    got = {(r["order_id"], r["product_key"]): r.asDict() for r in wh.read("gold.fact_orders").collect()}
    cols = ["order_id", "customer_key", "product_key", "order_date", "shipping_date", "gross_sales", "net_sales",
            "quantity", "discount", "profit", "unit_price"]
    want = {k: {c: v[c] for c in cols} for k, v in model.fact.items()}
    assert got == want


def test_step_log(built):
    wh, model = built
    got = {(r["delivery"], r["step_name"]): r.asDict() for r in step_report(wh).collect()}
    for m in model.steps:
        g = got[(m["delivery"], m["step_name"])]
        assert g["step_status"] == m["step_status"], m
        for c in ("rows_in_source", "rows_to_load", "rows_updated", "rows_inserted"):
            if c in m:
                assert g[c] == m[c], (m, c)
        if m["step_status"] == "SKIPPED":
            assert g["rows_loaded"] is None
        else:
            assert g["rows_loaded"] == g["rows_updated"] + g["rows_inserted"]
            assert g["rows_diff"] == g["rows_to_load"] - g["rows_loaded"]


def test_data_quality_rows(built):
    wh, model = built
    got = {(r["delivery"], r["dq_table_name"], r["dq_check_name"]): r.asDict() for r in data_quality_report(wh).collect()}
    want = {(m["delivery"], m["dq_table_name"], m["dq_check_name"]): m for m in model.dq}
    assert set(got) == set(want)
    for k, m in want.items():
        assert (got[k]["rows_checked"], got[k]["rows_failed"]) == (m["rows_checked"], m["rows_failed"]), k
        assert got[k]["dq_status"] == ("FAILED" if m["rows_failed"] else "PASSED")


def test_rejected_rows_match_the_checks(built):
    from collections import Counter

    from ledgerstar.plans.refresh import rejected_rows

    wh, model = built
    rows = rejected_rows(wh).collect()
    failed_steps = {
        (r["delivery"], r["ingest_table"]): r["rows_to_load"]
        for r in wh.committed_steps()
        if r["run_key"] == "refresh" and r["ingest_layer"] == "silver" and r["step_status"] == "FAILED"
    }
    per_step = Counter((r["delivery"], r["dq_table_name"]) for r in rows)
    assert dict(per_step) == failed_steps
    flagged = Counter((r["delivery"], r["dq_table_name"], c) for r in rows for c in r["failed_checks"])
    for m in model.dq:
        key = (m["delivery"], m["dq_table_name"])
        if key in failed_steps and m["dq_check_name"] not in ("PK_DUPLICATE", "UNQ_ORDER_ID_PRODUCT_ID"):
            assert flagged[(*key, m["dq_check_name"])] == m["rows_failed"], m
