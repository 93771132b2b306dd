"""Refreshing the warehouse: the nine loads of every delivery, in order, with a
durable load log that lets an interrupted refresh resume where it stopped.

One job run per delivery. Its steps run serially (each is a set of distributed
Spark jobs); a step that fails or is rejected changes nothing and is ``FAILED``;
the steps that read its table in that delivery are ``SKIPPED``; later deliveries
still run. A step counts as done only when its record is in the step log, so a
refresh stopped at any point - even inside a write - resumes at the first step not
completed and gives the same tables as one uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerstar.plans import loads
from ledgerstar.plans.store import TERMINAL, Warehouse, now
from ledgerstar.sources.raw import deliveries_of

JOB_NAME = "refresh_warehouse"


@dataclass(frozen=True)
class Step:
    name: str
    layer: str
    table: str
    load_type: str
    reads: tuple[str, ...]
    run: Callable[[loads.StepContext], loads.Outcome]

    @property
    def writes(self) -> str:
        return f"{self.layer}.{self.table}"


STEPS: list[Step] = [
    Step("load_bronze_customers", "bronze", "customers", "FULL", (), loads.load_bronze("customers")),
    Step("load_bronze_products", "bronze", "products", "FULL", (), loads.load_bronze("products")),
    Step("load_bronze_orders", "bronze", "orders", "FULL", (), loads.load_bronze("orders")),
    Step("load_silver_customers", "silver", "customers", "INCREMENTAL", ("bronze.customers",), loads.load_silver_upsert("customers")),
    Step("load_silver_products", "silver", "products", "INCREMENTAL", ("bronze.products",), loads.load_silver_upsert("products")),
    Step("load_silver_orders", "silver", "orders", "INCREMENTAL", ("bronze.orders",), loads.load_silver_orders),
    Step("load_gold_dim_customers", "gold", "dim_customers", "INCREMENTAL", ("silver.customers",), loads.load_dimension("dim_customers")),
    Step("load_gold_dim_products", "gold", "dim_products", "INCREMENTAL", ("silver.products",), loads.load_dimension("dim_products")),
    Step(
        "load_gold_fact_orders",
        "gold",
        "fact_orders",
        "INCREMENTAL",
        ("silver.orders", "gold.dim_customers", "gold.dim_products"),
        loads.load_fact_orders,
    ),
]

LAYERS = ("bronze", "silver", "gold")

STEP_COLUMNS = [
    "delivery",
    "step_name",
    "ingest_layer",
    "ingest_table",
    "load_type",
    "step_status",
    "rows_in_source",
    "rows_to_load",
    "rows_updated",
    "rows_inserted",
    "rows_loaded",
    "rows_diff",
]


class Interrupted(Exception):
    """The refresh stopped before finishing (a step budget ran out)."""


# SQL state classes of errors in the data: invalid values, and errors raised by a check.
DATA_ERROR_STATES = ("22", "P0001")


def is_data_error(exc: BaseException) -> bool:
    """Whether the data caused ``exc``: Spark names an SQL state for a value that cannot be
    read or a check that raised an error. Anything else (a full disk, lost executors, a
    cancelled job) stops the run, and the step counts as not run."""
    cause, seen = getattr(exc, "_origin", None) or getattr(exc, "java_exception", None), 0
    if isinstance(exc, PySparkException) and str(exc.getSqlState() or "").startswith(DATA_ERROR_STATES):
        return True
    while cause is not None and seen < 50:
        try:
            if str(cause.getSqlState() or "").startswith(DATA_ERROR_STATES):
                return True
        except Py4JError:  # not an error of Spark's own
            pass
        cause, seen = cause.getCause(), seen + 1
    return False


def _seconds(start, end) -> int:
    return int((end - start).total_seconds())


def _open_job(wh: Warehouse, run_key: str, delivery: int, layers: Sequence[str]) -> dict | None:
    """The open job record of (run_key, delivery), created when missing; None when
    that job already finished."""
    jobs = [j for j in wh.log("job_run") if j["run_key"] == run_key and j["delivery"] == delivery]
    if any(j["job_status"] in ("SUCCESSFUL", "FAILED") for j in jobs):
        return None
    if jobs:
        return jobs[0]
    ids = [j["job_run_id"] for j in wh.log("job_run")]
    job = {
        "job_run_id": (max(ids) + 1) if ids else 1001,
        "run_key": run_key,
        "delivery": delivery,
        "job_name": JOB_NAME,
        "job_scope": ", ".join(layers),
        "start_time": now(),
        "job_status": "RUNNING",
    }
    wh.append_log("job_run", [job])
    return job


def _record(wh: Warehouse, base: dict, outcome: loads.Outcome, started) -> dict:
    ended = now()
    status = outcome.status
    rec = dict(base)
    rec.update(
        seq=wh.next_seq(),
        start_time=started,
        end_time=ended,
        step_duration_seconds=_seconds(started, ended),
        step_status=status,
        table_path=outcome.table_path if status == "SUCCESSFUL" else None,
        write_mode=outcome.write_mode if status == "SUCCESSFUL" else None,
        table_rows=outcome.table_rows if status == "SUCCESSFUL" else None,
    )
    if status == "SKIPPED":
        counts = dict.fromkeys(["rows_in_source", "rows_to_load", "rows_updated", "rows_inserted", "rows_loaded", "rows_diff"])
    elif base["ingest_layer"] == "bronze":
        written = outcome.rows_inserted if status == "SUCCESSFUL" else 0
        counts = dict(rows_in_source=None, rows_to_load=None, rows_updated=0, rows_inserted=written, rows_loaded=written, rows_diff=None)
    else:
        updated = outcome.rows_updated if status == "SUCCESSFUL" else 0
        inserted = outcome.rows_inserted if status == "SUCCESSFUL" else 0
        loaded = (updated or 0) + (inserted or 0)
        to_load = outcome.rows_to_load
        counts = dict(
            rows_in_source=outcome.rows_in_source,
            rows_to_load=to_load,
            rows_updated=updated or 0,
            rows_inserted=inserted or 0,
            rows_loaded=loaded,
            rows_diff=None if to_load is None else to_load - loaded,
        )
    rec.update(counts)
    wh.append_log("step_run", [rec])
    return rec


def _waves() -> list[list[Step]]:
    """Steps grouped so that each group only reads tables written by earlier groups:
    the steps of one group are independent and run concurrently."""
    level: dict[str, int] = {}
    waves: list[list[Step]] = []
    for step in STEPS:
        w = 1 + max((level[t] for t in step.reads if t in level), default=-1)
        level[step.writes] = w
        while len(waves) <= w:
            waves.append([])
        waves[w].append(step)
    return waves


def _run_step(wh: Warehouse, raw, step: Step, run_key: str, delivery: int, job: dict, source: str, skip: bool) -> dict:
    step_run_id = f"{run_key}-{delivery}-{step.name}-{uuid.uuid4().hex[:12]}"
    base = dict(
        step_run_id=step_run_id,
        run_key=run_key,
        job_run_id=job["job_run_id"],
        delivery=delivery,
        step_name=step.name,
        load_type=step.load_type,
        ingest_layer=step.layer,
        ingest_table=step.table,
        source_path=",".join(step.reads) or source.format(delivery=delivery, table=step.table),
    )
    started = now()
    if skip:
        return _record(wh, base, loads.Outcome("SKIPPED"), started)
    ctx = loads.StepContext(wh, delivery, raw, started, step_run_id, job["job_run_id"])
    try:
        outcome = step.run(ctx)
    except Exception as exc:  # a data error fails this step only
        if not is_data_error(exc):
            raise
        outcome = loads.Outcome("FAILED", message=str(exc))
        outcome.error_class = type(exc).__name__
    if outcome.status == "FAILED":
        wh.append_log(
            "step_error",
            [
                {
                    "step_run_id": step_run_id,
                    "job_run_id": job["job_run_id"],
                    "error_timestamp": now(),
                    "step_status": "FAILED",
                    "err_procedure": step.name,
                    "err_class": getattr(outcome, "error_class", "LoadRejected"),
                    "err_message": outcome.message,
                }
            ],
        )
    return _record(wh, base, outcome, started)


# Thread-local job properties a refresh passes on to the threads of its concurrent
# steps, so that cancelling the caller's job group also cancels them.
INHERITED_PROPERTIES = ("spark.jobGroup.id", "spark.job.description", "spark.job.interruptOnCancel", "spark.scheduler.pool")


def _inheriting(wh: Warehouse, fn):
    sc = wh.spark.sparkContext
    props = {k: sc.getLocalProperty(k) for k in INHERITED_PROPERTIES}

    def run(*args):
        for key, value in props.items():
            if value is not None:
                sc.setLocalProperty(key, value)
        return fn(*args)

    return run


def run_deliveries(
    wh: Warehouse,
    raw: dict[str, DataFrame],
    deliveries: list[int],
    run_key: str = "refresh",
    max_steps: int | None = None,
    layers: Sequence[str] = LAYERS,
    source: str = "raw.{table}",
) -> bool:
    """Run (or resume) the loads of ``layers`` of each delivery in order under ``run_key``.

    The loads of a delivery run in dependency waves (bronze, silver, dimensions, fact);
    the loads within a wave are independent Spark jobs submitted concurrently.
    ``max_steps`` bounds the number of steps executed by this call; the run then stops
    and a later call resumes it. ``source`` is what the log gives as the source of bronze steps.
    Returns True when every delivery has finished."""
    executed = 0
    for delivery in deliveries:
        job = _open_job(wh, run_key, delivery, layers)
        if job is None:
            continue
        done = {
            r["step_name"]: r for r in wh.committed_steps() if r["run_key"] == run_key and r["delivery"] == delivery
        }
        not_updated: set[str] = {s.writes for s in STEPS if s.name in done and done[s.name]["step_status"] in ("FAILED", "SKIPPED")}
        for wave in _waves():
            left = [s for s in wave if s.layer in layers and s.name not in done]
            todo = left
            if max_steps is not None:
                todo = todo[: max(0, max_steps - executed)]
            executed += len(todo)
            with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
                step_runner = _inheriting(wh, _run_step)
                futures = [
                    pool.submit(step_runner, wh, raw, s, run_key, delivery, job, source, any(t in not_updated for t in s.reads))
                    for s in todo
                ]
                records = [f.result() for f in futures]
            for rec in records:
                if rec["step_status"] in ("FAILED", "SKIPPED"):
                    not_updated.add(f"{rec['ingest_layer']}.{rec['ingest_table']}")
            if len(todo) < len(left):
                return False
        statuses = [
            r["step_status"] for r in wh.committed_steps() if r["run_key"] == run_key and r["delivery"] == delivery
        ]
        ended = now()
        final = dict(job)
        final.update(
            end_time=ended,
            job_duration_seconds=_seconds(job["start_time"], ended),
            job_status="SUCCESSFUL" if all(s in ("SUCCESSFUL", "NO_OPERATION") for s in statuses) else "FAILED",
        )
        wh.append_log("job_run", [final])
    return True


def step_report(wh: Warehouse, *run_keys: str) -> DataFrame:
    """The logged step rows of ``run_keys`` (the refresh if none is given), one per delivery
    and step."""
    order = {s.name: i for i, s in enumerate(STEPS)}
    ordinal = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    log = wh.log_frame("step_run").where(F.col("run_key").isin(*(run_keys or ("refresh",))) & F.col("step_status").isin(*TERMINAL))
    return log.orderBy("delivery", ordinal[F.col("step_name")]).select(*STEP_COLUMNS)


def refresh_warehouse(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    wh: Warehouse,
    deliveries: list[int] | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Run (or resume) the nine loads for every delivery, ascending; returns the step
    rows. Raises :class:`Interrupted` when ``max_steps`` stopped the run early."""
    if deliveries is None:
        deliveries = deliveries_of(raw)
    if not run_deliveries(wh, raw, deliveries, "refresh", max_steps):
        raise Interrupted(f"stopped after {max_steps} steps")
    return step_report(wh, "refresh")


def _new_run_key(wh: Warehouse, purpose: str) -> str:
    """A run key that no job has yet, so that the next job runs whatever ran before it."""
    earlier = {j["run_key"] for j in wh.log("job_run") if j["run_key"].startswith(f"{purpose}-")}
    return f"{purpose}-{len(earlier) + 1}"


def rerun_delivery(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse, delivery: int, **options: str) -> DataFrame:
    """Run one delivery again, after the refresh, as a new job; returns its nine step rows.
    On an up-to-date warehouse every silver and gold step is a no-op."""
    run_key = _new_run_key(wh, f"rerun-{delivery}")
    run_deliveries(wh, raw, [delivery], run_key, **options)
    return step_report(wh, run_key)


def refresh_layer(wh: Warehouse, raw: dict[str, DataFrame], layer: str, delivery: int, **options: str) -> DataFrame:
    """Run the three loads of one layer for a delivery on the tables as they stand. Every call
    is a new job. A failure in another layer's job holds none of its steps back."""
    if layer not in LAYERS:
        raise ValueError(f"no layer {layer!r}; there are {', '.join(LAYERS)}")
    run_key = _new_run_key(wh, f"{layer}-{delivery}")
    run_deliveries(wh, raw, [delivery], run_key, layers=(layer,), **options)
    return step_report(wh, run_key)


def refresh_layers(wh: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Refresh every delivery in order, layer by layer; one row per delivery and step. Jobs
    that have finished are not run again, so a later call loads new deliveries only."""
    for delivery in deliveries_of(raw):
        for layer in LAYERS:
            run_deliveries(wh, raw, [delivery], f"refresh-{layer}", layers=(layer,))
    return step_report(wh, *(f"refresh-{layer}" for layer in LAYERS)).drop("step_name")


def rerun_failed_deliveries(wh: Warehouse, raw: dict[str, DataFrame], rounds: int = 1) -> DataFrame:
    """Run each delivery that had a failed step in the refresh again, ``rounds`` times, each
    time with all nine steps and as a new job. Returns the steps of each round; none if
    nothing had failed."""
    failed = sorted({r["delivery"] for r in wh.committed_steps() if r["run_key"] == "refresh" and r["step_status"] == "FAILED"})
    steps = step_report(wh).where(F.lit(False)).select(F.lit(0).alias("round"), "*")
    for turn in range(1, rounds + 1):
        for delivery in failed:
            again = rerun_delivery(wh.spark, raw, wh, delivery)
            steps = steps.union(again.select(F.lit(turn).alias("round"), "*"))
    return steps.drop("step_name")


def job_report(wh: Warehouse) -> DataFrame:
    """One row per job and step of everything that ever ran on the warehouse, in order."""
    jobs = wh.log_frame("job_run").select("job_run_id", "job_scope").distinct()
    whole = F.col("job_scope") == ", ".join(LAYERS)
    jobs = jobs.select(
        "job_run_id",
        F.row_number().over(Window.orderBy("job_run_id")).alias("job_number"),  # a few rows of log
        F.when(whole, "END_TO_END").otherwise(F.upper("job_scope")).alias("job_scope"),
    )
    steps = wh.log_frame("step_run").where(F.col("step_status").isin(*TERMINAL)).join(jobs, "job_run_id")
    return steps.orderBy("job_number", "seq").select("job_number", "job_scope", *STEP_COLUMNS).drop("step_name")


def load_audit_summary(wh: Warehouse, run_key: str = "refresh") -> DataFrame:
    """One row per job run (delivery): its status, step outcomes and row totals."""
    steps = wh.log_frame("step_run").where((F.col("run_key") == run_key) & F.col("step_status").isin(*TERMINAL))
    status = F.col("step_status")
    per_job = steps.groupBy("delivery").agg(
        F.count(F.when(status == "SUCCESSFUL", 1)).alias("steps_successful"),
        F.count(F.when(status == "NO_OPERATION", 1)).alias("steps_no_operation"),
        F.count(F.when(status == "FAILED", 1)).alias("steps_failed"),
        F.count(F.when(status == "SKIPPED", 1)).alias("steps_skipped"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(F.col("ingest_layer") != "bronze", F.col("rows_diff"))), F.lit(0)).cast("long").alias("rows_diff"),
    )
    jobs = (
        wh.log_frame("job_run")
        .where((F.col("run_key") == run_key) & F.col("job_status").isin("SUCCESSFUL", "FAILED"))
        .select("delivery", "job_duration_seconds")
    )
    clean = (F.col("steps_failed") == 0) & (F.col("steps_skipped") == 0)
    return (
        per_job.join(jobs, "delivery", "left")
        .select(
            F.col("delivery").cast("int").alias("delivery"),
            F.when(clean, "SUCCESSFUL").otherwise("FAILED").alias("job_status"),
            *[F.col(c).cast("long").alias(c) for c in ["steps_successful", "steps_no_operation", "steps_failed", "steps_skipped"]],
            "rows_loaded",
            "rows_diff",
            F.col("job_duration_seconds").cast("long").alias("job_duration_seconds"),
        )
        .orderBy("delivery")
    )


def rejected_rows(wh: Warehouse, run_key: str = "refresh") -> DataFrame:
    """The staged rows of every rejected silver load of ``run_key``: delivery, table,
    the row's values as JSON and the checks it fails."""
    from functools import reduce

    from pyspark.sql.types import ArrayType, StringType, StructField, StructType

    schema = StructType([StructField("row_values", StringType()), StructField("failed_checks", ArrayType(StringType()))])
    parts = [
        wh.spark.read.schema(schema)
        .parquet(loads.quarantine_location(wh, r["step_run_id"]))
        .select(F.lit(r["delivery"]).alias("delivery"), F.lit(r["ingest_table"]).alias("dq_table_name"), "row_values", "failed_checks")
        for r in wh.committed_steps()
        if r["run_key"] == run_key and r["ingest_layer"] == "silver" and r["step_status"] == "FAILED" and r["rows_to_load"]
    ]
    if not parts:
        empty = StructType([StructField("delivery", IntegerType()), StructField("dq_table_name", StringType()), *schema.fields])
        return wh.spark.createDataFrame([], empty)
    return reduce(DataFrame.unionByName, parts).orderBy("delivery", "dq_table_name", "row_values")


def data_quality_report(wh: Warehouse, run_key: str = "refresh") -> DataFrame:
    """Check results of every committed silver step of ``run_key``; the rows of an
    attempt that was interrupted before it committed are left out."""
    committed = (
        wh.log_frame("step_run")
        .where((F.col("run_key") == run_key) & F.col("step_status").isin(*TERMINAL))
        .select("step_run_id")
    )
    dq = wh.log_frame("data_quality").join(committed, "step_run_id", "left_semi")
    return dq.select(
        "delivery", "dq_layer_name", "dq_table_name", "dq_check_name", "rows_checked", "rows_failed", "dq_status"
    ).orderBy("delivery", "dq_table_name", "dq_check_name")
