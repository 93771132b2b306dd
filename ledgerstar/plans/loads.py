"""The nine table loads of one delivery: bronze, silver and gold.

Each load reads committed tables of the warehouse, counts and checks its delta in a
single aggregate, decides, and writes its result to an unpublished location; the
runner publishes the location by committing the step record. Row counts of the
tables come from the load log, not from scans. Where a delta is read several times
(dimension changes) it is staged: written once and read back, which also cuts the
lineage.
"""

from __future__ import annotations

import datetime as _dt
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.hashing import row_fingerprint
from ledgerstar.operators.cleanse import clean_customers, clean_products, parse_orders, repair_order_amounts
from ledgerstar.operators.incremental import (
    BROADCAST_DIMENSION_ROWS,
    created_or_kept,
    flag_changes_by_key,
    flag_unmatched,
    restrict_to_keys,
    small_dimension,
    upsert_by_key,
)
from ledgerstar.operators.keys import number_in_order
from ledgerstar.operators.quality import SUITES, count_if, dq_counts, dq_gate, dq_report_rows, failing_checks
from ledgerstar.operators.star import DIM_ATTRIBUTES, customer_keys_by_order, dimension_changes, resolve_fact_keys, violation_counts
from ledgerstar.plans.store import BUCKET_KEY, ORDER_HASHED, Warehouse
from ledgerstar.schemas import RAW_COLUMNS, SILVER_ORDERS, GOLD_SCHEMAS
from ledgerstar.sources.feeds import file_status, parse_feed_lines
from ledgerstar.sources.files import number_lines

# Columns hashed to detect a change: every attribute of a customer or product; for
# an order line only its ids and quantity (price and date corrections are not loaded).
HASHED = {
    "customers": (RAW_COLUMNS["customers"], True),
    "products": (RAW_COLUMNS["products"], True),
    "orders": (ORDER_HASHED, False),
}
NATURAL_ID = {"customers": "customer_id", "products": "product_id"}


@dataclass
class StepContext:
    wh: Warehouse
    delivery: int
    raw: dict[str, DataFrame]
    run_time: _dt.datetime
    step_run_id: str
    job_run_id: int
    delivered: int | None = None  # rows of the delivery when not read from bronze

    def run_time_lit(self) -> Column:
        return F.lit(self.run_time.isoformat(sep=" ")).cast("timestamp_ntz")

    def log_quality(self, report: list[dict]) -> None:
        """Append the check results to the data-quality log before any gate decision."""
        stamp = self.run_time
        rows = [
            {**r, "step_run_id": self.step_run_id, "job_run_id": self.job_run_id, "delivery": self.delivery, "dq_timestamp": stamp}
            for r in report
        ]
        self.wh.append_log("data_quality", rows)


def quarantine_location(wh: Warehouse, step_run_id: str) -> str:
    """Where the rows of a rejected delta are kept, by step attempt."""
    return wh.root + "/_quarantine/" + step_run_id


def quarantine(ctx: StepContext, rows: DataFrame, table: str) -> None:
    """Keep the rows of a rejected delta with the checks each fails, for inspection."""
    ctx.wh.write(rows, quarantine_location(ctx.wh, ctx.step_run_id))


@contextmanager
def persisted(df: DataFrame):
    """``df`` kept (memory, spilling to disk) for the passes of one step, then released.
    A lost executor only costs a recomputation from the lineage."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


@dataclass
class Outcome:
    status: str
    rows_in_source: int | None = None
    rows_to_load: int | None = None
    rows_updated: int | None = None
    rows_inserted: int | None = None
    table_path: str | None = None
    write_mode: str | None = None
    message: str | None = None
    table_rows: int | None = None


def _refused_files(ctx: StepContext, lines: DataFrame, parsed: DataFrame, kind: str) -> str | None:
    """Why a delivery's extract files can't be loaded: one malformed file, or none at all,
    rejects the feed."""
    files = file_status(lines, parsed, kind).agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(F.when(~F.col("well_formed"), F.col("file_name")))).alias("malformed")
    )
    found = files.first()
    if found["malformed"]:
        return f"malformed {kind} files: {', '.join(found['malformed'])}"
    return None if found["n"] else f"no {kind} file in delivery {ctx.delivery}"


def load_bronze(kind: str):
    """Full replace of the bronze table with the delivery's raw rows. The source holds either
    rows, or the text lines of extract files, numbered or as read from disk. Rows of files are
    written with their file and line before they are checked; only a step that succeeds
    publishes what it wrote."""

    def run(ctx: StepContext) -> Outcome:
        rows = ctx.raw[kind].where(F.col("delivery") == ctx.delivery)
        location = ctx.wh.new_location(f"bronze.{kind}")
        if "line" in rows.columns:
            lines = rows if "line_no" in rows.columns else number_lines(rows, ctx.wh.stage)
            parsed = parse_feed_lines(lines, kind)
            ctx.wh.write(parsed, location)
            refused = _refused_files(ctx, lines, ctx.wh.spark.read.schema(parsed.schema).parquet(location), kind)
            if refused:
                return Outcome("FAILED", message=refused)
        else:
            ctx.wh.write(rows.select(*RAW_COLUMNS[kind]), location)
        written = ctx.wh.spark.read.parquet(location).count()
        return Outcome(
            "SUCCESSFUL", rows_updated=0, rows_inserted=written, table_path=location, write_mode="replace", table_rows=written
        )

    return run


def load_silver_upsert(kind: str):
    """Incremental upsert of silver customers or products by natural id.

    The delta is the delivery's cleansed rows whose (id, fingerprint) matches no silver
    row. It is checked; a critical failure, or an id repeated anywhere in the
    delivery, rejects it. Otherwise each delta row replaces the silver row of its id
    (keeping ``dwh_create_date``) or is inserted."""
    id_col = NATURAL_ID[kind]
    attrs = RAW_COLUMNS[kind]
    cleaner = clean_customers if kind == "customers" else clean_products

    def run(ctx: StepContext) -> Outcome:
        wh = ctx.wh
        hashed, upper = HASHED[kind]
        source = cleaner(wh.read(f"bronze.{kind}"))
        silver = wh.read(f"silver.{kind}")
        delivered = wh.table_rows(f"bronze.{kind}")
        # Every source row, flagged when its (id, fingerprint) matches no silver row.
        matching = restrict_to_keys(silver, source, [id_col], delivered, wh.table_rows(f"silver.{kind}"))
        flagged = flag_changes_by_key(source, matching, id_col, row_fingerprint(hashed, upper), carry=["dwh_create_date"])
        with persisted(flagged) as flagged:
            return merge(ctx, silver, flagged)

    def merge(ctx: StepContext, silver: DataFrame, flagged: DataFrame) -> Outcome:
        wh = ctx.wh
        in_delta = F.col("_delta")
        checks = SUITES[kind](in_delta)
        # One aggregate: source size, ids repeated anywhere in the delivery, and the
        # checks of the delta.
        counts = dq_counts(
            flagged,
            checks,
            {
                "_source": F.count(F.lit(1)),
                "_repeats": F.count(id_col) - F.count_distinct(id_col),
                "_updates": count_if(in_delta & F.col("_target_dwh_create_date").isNotNull()),
            },
            within=in_delta,
        )
        n, to_load = counts["_source"], counts["rows_checked"]
        if to_load == 0:
            return Outcome("NO_OPERATION", n, 0, 0, 0)
        report = dq_report_rows(counts, checks, kind)
        ctx.log_quality(report)
        failed = dq_gate(report)
        if counts["_repeats"]:
            failed.append(f"{counts['_repeats']} repeated {id_col} in the delivery")
        if failed:
            repeated = flagged.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
            quarantine(ctx, failing_checks(flagged.where(in_delta), kind, attrs, repeated), kind)
            return Outcome("FAILED", n, to_load, 0, 0, message="rejected by critical checks: " + ", ".join(failed))
        incoming = flagged.where(in_delta).select(
            *attrs,
            "dwh_row_hash",
            created_or_kept(F.col("_target_dwh_create_date"), ctx.run_time_lit()).alias("dwh_create_date"),
        )
        merged = upsert_by_key(silver, incoming, id_col, to_load)
        location = wh.new_location(f"silver.{kind}")
        wh.write(merged, location)
        updates = counts["_updates"]
        inserts = to_load - updates
        rows = wh.table_rows(f"silver.{kind}") + inserts
        return Outcome("SUCCESSFUL", n, to_load, updates, inserts, location, "replace", table_rows=rows)

    return run


def silver_order_lines(bronze_orders: DataFrame) -> DataFrame:
    """Parsed and repaired order lines of a delivery."""
    return repair_order_amounts(parse_orders(bronze_orders))


def load_order_lines(ctx: StepContext, lines: DataFrame) -> Outcome:
    """Append the lines of one delivery whose (order_id, product_id, fingerprint) is not
    yet in silver, behind the order checks. Lines are matched on the few numbers that the
    fingerprint is made of, which are far narrower than the hash itself.

    One aggregate counts the delivery (evaluating every parsed value, so one bad value
    fails the load) and checks its new lines; only then are the new lines written, as
    a new segment of the table. The parsed, flagged lines are persisted for the two
    passes, so each line is parsed and joined once."""
    wh = ctx.wh
    keys = ["order_id", "product_id"]
    rest = [c for c in HASHED["orders"][0] if c not in keys]
    delivered = wh.table_rows("bronze.orders") if ctx.delivered is None else ctx.delivered
    loaded = [
        restrict_to_keys(part.select(*keys, *rest), lines, ["order_id"], delivered, wh.table_rows("silver.orders"))
        for part in wh.history("silver.orders")
    ]
    # A large delivery is placed by order once. Matching, checks and the write then leave it there.
    buckets = wh.buckets_for(delivered)
    flagged = flag_unmatched(lines.repartition(buckets, BUCKET_KEY) if buckets else lines, loaded, keys, rest)
    with persisted(flagged) as flagged:
        return _append_new_lines(ctx, flagged, buckets)


def _append_new_lines(ctx: StepContext, flagged: DataFrame, buckets: int | None) -> Outcome:
    wh = ctx.wh
    in_delta = F.col("_delta")
    parsed_cols = ["order_date", "shipping_date", "gross_sales", "discount", "profit", "unit_price", "net_sales"]
    checks = SUITES["orders"](in_delta)
    extra = {"_source": F.count(F.lit(1)), **{f"_parsed_{c}": F.count(c) for c in parsed_cols}}
    counts = dq_counts(flagged, checks, extra, within=in_delta)
    n, to_load = counts["_source"], counts["rows_checked"]
    if to_load == 0:
        return Outcome("NO_OPERATION", n, 0, 0, 0)
    report = dq_report_rows(counts, checks, "orders")
    ctx.log_quality(report)
    failed = dq_gate(report)
    if failed:
        columns = [c for c in SILVER_ORDERS.fieldNames() if c not in ("dwh_row_hash", "dwh_create_date")]
        quarantine(ctx, failing_checks(flagged.where(in_delta), "orders", columns), "orders")
        return Outcome("FAILED", n, to_load, 0, 0, message="rejected by critical checks: " + ", ".join(failed))
    # The hash is computed from the line whenever it is read.
    added = {"dwh_row_hash": F.lit(None).cast("string"), "dwh_create_date": ctx.run_time_lit()}
    location = wh.write_segment(flagged.where(in_delta), "silver.orders", to_load, added, buckets)
    total = wh.table_rows("silver.orders") + to_load
    return Outcome("SUCCESSFUL", n, to_load, 0, to_load, location, "append", table_rows=total)


def load_silver_orders(ctx: StepContext) -> Outcome:
    """Append new order lines to silver. Lines are never updated: a new quantity adds
    a second row, and a change to prices, dates or amounts alone is not loaded."""
    return load_order_lines(ctx, silver_order_lines(ctx.wh.read("bronze.orders")))


def load_dimension(dim_name: str):
    """Type-1 maintenance of a dimension from silver: changed members are overwritten
    in place (keeping their key), new members get consecutive keys above the current
    maximum in ascending natural-id order. The changed rows are audited before the
    write; a violation refuses the load."""
    id_col, key_col, _attrs = DIM_ATTRIBUTES[dim_name]
    silver_table = "silver.customers" if dim_name == "dim_customers" else "silver.products"
    columns = GOLD_SCHEMAS[dim_name].fieldNames()

    def run(ctx: StepContext) -> Outcome:
        wh = ctx.wh
        silver = wh.read(silver_table)
        dim = wh.read(f"gold.{dim_name}")
        n_source = wh.table_rows(silver_table)
        staged = wh.stage(dimension_changes(silver, dim, dim_name), f"{dim_name}_changes")
        # Changed members carry their key; new ones get keys above the maximum. The
        # audit of the changed rows (keys are unique by construction) runs in the same
        # aggregate as the counts.
        audited = staged.withColumn(key_col, F.coalesce(F.col("_existing_key"), F.lit(0)))
        stats, broken = violation_counts(audited, dim_name, skip=(key_col,), extra={"updates": F.count("_existing_key")})
        n, updates = stats["rows"], stats["updates"]
        if n == 0:
            return Outcome("NO_OPERATION", n_source, 0, 0, 0)
        if broken:
            text = ", ".join(f"{t}({c})={v}" for c, t, v in broken)
            return Outcome("FAILED", n_source, n, 0, 0, message="refused by constraint audit: " + text)
        inserts = n - updates
        keyed = staged.withColumn(key_col, F.col("_existing_key"))
        if inserts:
            # Keys run consecutively from 101 and members are never deleted, so the
            # current maximum is 100 plus the dimension's row count.
            base = 100 + wh.table_rows(f"gold.{dim_name}")
            newcomers = staged.where(F.col("_existing_key").isNull()).select(id_col)
            ordinals = number_in_order(newcomers, id_col, inserts, lambda df, name: wh.stage(df, f"{dim_name}_{name}"))
            keyed = staged.join(ordinals, id_col, "left").withColumn(
                key_col, F.coalesce(F.col("_existing_key"), F.lit(base) + F.col("_ordinal"))
            )
        changed = keyed.select(*columns)
        merged = upsert_by_key(dim, changed, id_col, n)
        location = wh.new_location(f"gold.{dim_name}")
        wh.write(merged, location)
        rows = wh.table_rows(f"gold.{dim_name}") + inserts
        return Outcome("SUCCESSFUL", n_source, n, updates, inserts, location, "replace", table_rows=rows)

    return run


def pending_order_segments(wh: Warehouse) -> list[tuple[str, int]]:
    """Silver order segments that may hold lines not yet in the fact table.

    A fact load that succeeded (or found nothing to do) leaves every silver line of
    that moment represented in the fact table, and silver lines never change, so only
    segments appended after the last such load can add facts."""
    steps = wh.committed_steps()
    last = max(
        (r["seq"] for r in steps if r["ingest_table"] == "fact_orders" and r["step_status"] in ("SUCCESSFUL", "NO_OPERATION")),
        default=0,
    )
    return [
        (r["table_path"], r["rows_loaded"] or 0)
        for r in steps
        if r["ingest_layer"] == "silver" and r["ingest_table"] == "orders" and r["table_path"] and r["seq"] > last
    ]


def load_fact_orders(ctx: StepContext) -> Outcome:
    """Append silver order lines under surrogate keys, once per (order_id, product_key).
    A kept line with a NULL (other than the shipping date), or two kept lines sharing
    a pair, refuses the load. The kept lines are written once, to an unpublished
    segment that the step record publishes."""
    wh = ctx.wh
    n_source = wh.table_rows("silver.orders")
    segments = pending_order_segments(wh)
    if not segments:
        return Outcome("NO_OPERATION", n_source, 0, 0, 0)
    pending = sum(n for _, n in segments)
    candidates = reduce(DataFrame.unionByName, wh.history("silver.orders", [p for p, _ in segments]))
    buckets = wh.buckets_for(pending)
    # Dimensions and facts are cut to the candidates' keys first when the candidates
    # are few (their count comes from the log), so neither is shuffled.
    customers = restrict_to_keys(
        wh.read("gold.dim_customers"), candidates, ["customer_id"], pending, wh.table_rows("gold.dim_customers")
    )
    products = restrict_to_keys(
        wh.read("gold.dim_products"), candidates, ["product_id"], pending, wh.table_rows("gold.dim_products")
    )
    if buckets and wh.table_rows("gold.dim_customers") > BROADCAST_DIMENSION_ROWS:
        customers = customer_keys_by_order(candidates, customers, buckets)
    else:
        customers = small_dimension(customers, wh.table_rows("gold.dim_customers"))
    products = small_dimension(products, wh.table_rows("gold.dim_products"))
    resolved = resolve_fact_keys(candidates, customers, products)
    pair = ["order_id", "product_key"]
    for part in wh.history("gold.fact_orders"):
        # Cut by the candidates' orders, so that the dimensions are joined only once.
        existing = restrict_to_keys(part.select(*pair), candidates, ["order_id"], pending, wh.table_rows("gold.fact_orders"))
        resolved = resolved.join(existing, pair, "left_anti")
    location = wh.write_segment(resolved, "gold.fact_orders", pending, buckets=buckets)
    (written,) = wh.history("gold.fact_orders", [location])
    stats, broken = violation_counts(written, "fact_orders")
    n = stats["rows"]
    if n == 0:
        return Outcome("NO_OPERATION", n_source, 0, 0, 0)
    if broken:
        text = ", ".join(f"{t}({c})={v}" for c, t, v in broken)
        return Outcome("FAILED", n_source, n, 0, 0, message="refused by constraint audit: " + text)
    rows = wh.table_rows("gold.fact_orders") + n
    return Outcome("SUCCESSFUL", n_source, n, 0, n, location, "append", table_rows=rows)
