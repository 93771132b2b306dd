"""The silver orders load as a stream of arriving order lines.

A delivery's raw order files land in a folder of their own, however many they are; once
they are complete, a marker announces the folder. The stream reads the markers, one delivery
per micro-batch, and applies the whole folder with the same rules as the batch load (delta
by fingerprint, data-quality checks, rejection on a critical failure, append). Progress is
kept twice: Spark's checkpoint records which markers were consumed, and the warehouse's load
log records which deliveries were applied. A batch replayed after a restart therefore finds its deliveries already
committed and changes nothing, so no delivery is lost or applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.plans import loads
from ledgerstar.plans.refresh import _record, is_data_error
from ledgerstar.plans.store import Warehouse, now
from ledgerstar.sources.raw import raw_schema

RUN_KEY = "stream"


def apply_delivery(wh: Warehouse, rows: DataFrame, delivery: int, job_run_id: int = 0) -> dict:
    """Apply one delivery of raw order lines to silver orders (once)."""
    done = [
        r for r in wh.committed_steps() if r["run_key"] == RUN_KEY and r["delivery"] == delivery and r["step_name"] == "load_silver_orders"
    ]
    if done:
        return done[0]
    started = now()
    step_run_id = f"{RUN_KEY}-{delivery}-{uuid.uuid4().hex[:12]}"
    rows = rows.select(*raw_schema("orders").fieldNames()).drop("delivery")
    ctx = loads.StepContext(wh, delivery, {}, started, step_run_id, job_run_id, delivered=rows.count())
    lines = loads.silver_order_lines(rows)
    try:
        outcome = loads.load_order_lines(ctx, lines)
    except Exception as exc:
        if not is_data_error(exc):
            raise
        outcome = loads.Outcome("FAILED", message=str(exc))
    if outcome.status == "FAILED":
        wh.append_log(
            "step_error",
            [
                dict(
                    step_run_id=step_run_id,
                    job_run_id=job_run_id,
                    error_timestamp=now(),
                    step_status="FAILED",
                    err_procedure="load_silver_orders",
                    err_class="LoadRejected",
                    err_message=outcome.message,
                )
            ],
        )
    base = dict(
        step_run_id=step_run_id,
        run_key=RUN_KEY,
        job_run_id=job_run_id,
        delivery=delivery,
        step_name="load_silver_orders",
        load_type="INCREMENTAL",
        ingest_layer="silver",
        ingest_table="orders",
        source_path="stream",
    )
    return _record(wh, base, outcome, started)


MARKER = "delivery int, folder string"


def announce_delivery(spark: SparkSession, markers_dir: str, delivery: int, folder: str) -> None:
    """Tell the stream that the order files of ``delivery`` in ``folder`` are complete."""
    spark.createDataFrame([(delivery, folder)], MARKER).coalesce(1).write.mode("append").parquet(markers_dir)


def start_silver_orders_stream(spark: SparkSession, markers_dir: str, wh: Warehouse, checkpoint_dir: str):
    """Apply every delivery announced in ``markers_dir`` and not yet applied, then stop.
    All open deliveries form one batch and are applied by their number, so the order does not
    hang on the times of the marker files. A batch that is run again skips what it has applied.
    Returns the finished :class:`StreamingQuery`."""
    markers = spark.readStream.schema(MARKER).parquet(markers_dir)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        for marker in batch.orderBy("delivery").collect():
            rows = spark.read.schema(raw_schema("orders")).parquet(marker["folder"])
            apply_delivery(wh, rows, marker["delivery"], batch_id)

    query = (
        markers.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def silver_orders(wh: Warehouse) -> DataFrame:
    return wh.read("silver.orders")
