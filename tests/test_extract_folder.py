"""Folders of extract files, from disk to the star. All rows are made up for the test."""

import os

import pytest

from ledgerstar.plans.extracts import load_again, load_folder, load_layer
from ledgerstar.plans.store import Warehouse

CUSTOMER = "{0};Ana;Ruiz;1000;Madrid;Spain;10"
PRODUCT = "{0};Desk;Furniture;Tables"
ORDER = "{0};{1};{2};3/1/2021;5/1/2021;20,00;2;0;1,00;10,00"


def land(folder, delivery, files):
    os.makedirs(f"{folder}/delivery={delivery}", exist_ok=True)
    for name, lines in files.items():
        with open(f"{folder}/delivery={delivery}/{name}", "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in ["header", *lines]))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Two deliveries, the second with a malformed orders file."""
    folder = str(tmp_path_factory.mktemp("extracts"))
    land(folder, 1, {"customers.csv": [CUSTOMER.format(1), CUSTOMER.format(2)], "products_a.csv": [PRODUCT.format(7)], "orders.csv": [ORDER.format(100, 1, 7)]})
    land(folder, 2, {"customers.csv": [CUSTOMER.format(3)], "products_a.csv": [PRODUCT.format(7)], "products_b.csv": [PRODUCT.format(8)], "orders_1.csv": [ORDER.format(101, 2, 7)], "orders_2.csv": [ORDER.format(102, 3, 8) + ";more"]})
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    return wh, folder, load_folder(wh, folder).collect()


def orders(wh):
    return sorted(r["order_id"] for r in wh.read("gold.fact_orders").collect())


def test_a_malformed_file_costs_its_feed_the_delivery(loaded):
    wh, folder, steps = loaded
    status = {(r["delivery"], r["ingest_layer"], r["ingest_table"]): r["step_status"] for r in steps}
    assert len(status) == 18 and status[2, "bronze", "orders"] == "FAILED"
    assert status[2, "silver", "orders"] == status[2, "gold", "fact_orders"] == "SKIPPED"
    assert status[2, "gold", "dim_customers"] == status[2, "gold", "dim_products"] == "SUCCESSFUL"
    assert orders(wh) == [100]
    assert [r["order_id"] for r in wh.read("bronze.orders").collect()] == [100]
    assert [e["err_message"] for e in wh.log("step_error")] == ["malformed orders files: orders_2.csv"]
    sources = {r["source_path"] for r in wh.log("step_run") if r["ingest_layer"] == "bronze" and r["delivery"] == 2}
    assert f"{folder}/delivery=2/orders*" in sources


def test_every_request_is_a_job(loaded):
    """A layer runs on every call; a mended delivery loads again; a late one comes by itself."""
    wh, folder, _ = loaded
    jobs = 2
    for layer in ("bronze", "bronze", "silver", "gold"):
        jobs += 1
        last = [r for r in load_layer(wh, folder, layer, 1).collect() if r["job_number"] == jobs]
        assert [(r["job_scope"], r["ingest_layer"], r["delivery"]) for r in last] == [(layer.upper(), layer, 1)] * 3
    land(folder, 2, {"orders_2.csv": [ORDER.format(102, 3, 8)]})
    assert len([r for r in load_again(wh, folder, 2).collect() if r["job_number"] == jobs + 1]) == 9
    assert orders(wh) == [100, 101, 102]
    land(folder, 3, {"customers.csv": [CUSTOMER.format(4)], "products.csv": [PRODUCT.format(8)], "orders.csv": [ORDER.format(103, 4, 8)]})
    steps = load_folder(wh, folder).collect()
    assert {r["delivery"] for r in steps if r["job_number"] > jobs + 1} == {3} and orders(wh) == [100, 101, 102, 103]
    finished = [j for j in wh.log("job_run") if j["job_status"] != "RUNNING"]
    assert len(finished) == jobs + 2 and all(j["end_time"] >= j["start_time"] and j["job_duration_seconds"] >= 0 for j in finished)
    assert len(load_folder(wh, folder).collect()) == len(steps)
