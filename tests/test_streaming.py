"""The streaming silver orders load: deliveries landing as files are applied once
each, in order, across restarts, with rejected batches changing nothing."""

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerstar.plans.store import Warehouse
from ledgerstar.sources.raw import raw_schema
from ledgerstar.streaming.silver_orders import RUN_KEY, announce_delivery, silver_orders, start_silver_orders_stream

# Made-up order lines of three deliveries; delivery 3 has a NULL order id.
LINES = [
    (1, 10, 1, "3/1/2021", None, "20,00", 2, "0", "1,00", "10,00", 1),
    (1, 10, 2, "3/1/2021", None, "5,00", 1, "0", "1,00", "5,00", 1),
    (1, 10, 1, "3/1/2021", None, "20,00", 2, "0", "1,00", "10,00", 2),
    (2, 11, 1, "4/1/2021", "5/1/2021", "10,00", 1, "0", "1,00", "10,00", 2),
    (None, 11, 1, "4/1/2021", None, "10,00", 1, "0", "1,00", "10,00", 3),
    (3, 12, 1, "4/1/2021", None, "10,00", 1, "0", "1,00", "10,00", 3),
]


def _land(spark, root, delivery):
    """Each delivery lands in several files."""
    folder = f"{root}/landing/{delivery}"
    rows = [r for r in LINES if r[-1] == delivery]
    spark.createDataFrame(rows, raw_schema("orders")).repartition(3, "product_id", "order_id").write.parquet(folder)
    announce_delivery(spark, f"{root}/markers", delivery, folder)


def test_stream_applies_each_delivery_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    markers, checkpoint = f"{root}/markers", f"{root}/checkpoint"
    wh = Warehouse(spark, f"{root}/warehouse")
    _land(spark, root, 1)
    _land(spark, root, 2)
    start_silver_orders_stream(spark, markers, wh, checkpoint)
    first = sorted((r["order_id"], r["product_id"]) for r in silver_orders(wh).collect())
    assert first == [(1, 1), (1, 2), (2, 1)]
    # restart from the checkpoint with one more (defective) delivery
    _land(spark, root, 3)
    restarted = Warehouse(spark, f"{root}/warehouse")
    start_silver_orders_stream(spark, markers, restarted, checkpoint)
    steps = {r["delivery"]: r["step_status"] for r in restarted.committed_steps() if r["run_key"] == RUN_KEY}
    assert steps == {1: "SUCCESSFUL", 2: "SUCCESSFUL", 3: "FAILED"}
    assert sorted((r["order_id"], r["product_id"]) for r in silver_orders(restarted).collect()) == first
    # a further restart finds nothing new
    again = Warehouse(spark, f"{root}/warehouse")
    start_silver_orders_stream(spark, markers, again, checkpoint)
    assert silver_orders(again).count() == 3
    dq = again.log_frame("data_quality").where(F.col("delivery") == 3).count()
    assert dq == 8


def test_every_file_of_a_delivery_is_loaded(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(n, 10, 1, "3/1/2021", None, "10,00", 1, "0", "1,00", "10,00", 1) for n in range(40)]
    spark.createDataFrame(rows, raw_schema("orders")).repartition(8).write.parquet(f"{root}/landing")
    announce_delivery(spark, f"{root}/markers", 1, f"{root}/landing")
    wh = Warehouse(spark, f"{root}/warehouse")
    start_silver_orders_stream(spark, f"{root}/markers", wh, f"{root}/checkpoint")
    assert silver_orders(wh).count() == 40


def test_open_deliveries_are_applied_by_number(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for delivery in (2, 1):
        _land(spark, root, delivery)
    wh = Warehouse(spark, f"{root}/warehouse")
    start_silver_orders_stream(spark, f"{root}/markers", wh, f"{root}/checkpoint")
    steps = [(r["delivery"], r["rows_inserted"]) for r in wh.committed_steps()]
    assert steps == [(1, 2), (2, 1)]


def test_an_unreadable_log_is_not_taken_for_an_empty_one(spark, scratch, monkeypatch):
    assert Warehouse(spark, scratch).log("step_run") == []

    def refuse(*_args, **_options):
        raise AnalysisException("access denied")

    monkeypatch.setattr(type(spark.read), "parquet", refuse)
    with pytest.raises(AnalysisException):
        Warehouse(spark, scratch).log("step_run")
