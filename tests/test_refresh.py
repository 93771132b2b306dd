"""Load sequences on small hand-built deliveries: updates keep keys, case-only edits
are no change, a rejected delivery changes nothing, an orphan order blocks the fact
load, a rerun is a no-op, and a resumed refresh equals an uninterrupted one."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerstar.plans.refresh import Interrupted, load_audit_summary, refresh_layers, refresh_warehouse, rerun_delivery, rerun_failed_deliveries
from ledgerstar.plans.store import Warehouse
from ledgerstar.sources.raw import raw_schema

# Made-up customers, products and orders for the test.
CUSTOMERS = [
    (20, "Ana", "Ruiz", 1000, "Madrid", "Spain", 10, 1),
    (10, "Ben", "Lee", 2000, "Boston", "USA", 5, 1),
    (10, "Ben", "LEE", 2000, "Boston", "USA", 5, 2),  # case-only edit: no change
    (20, "Ana", "Ruiz", 1000, "Sevilla", "Spain", 10, 2),  # city change: update
    (30, "Cy", "Mo", None, None, None, None, 2),  # new member
    (None, "Nobody", "X", 1, "Y", "France", 1, 3),  # NULL id: delivery 3 rejected
    (40, "Dee", "Fox", 5, "Lyon", "France", 3, 3),
    (40, "Dee", "Fox", 5, "Lyon", "France", 3, 4),  # delivery 4 re-sends, corrected
]
PRODUCTS = [
    (2, "Chair", "Furniture", "Chairs", 1),
    (1, "Desk", "Furniture", "Tables", 1),
    (1, "Desk XL", "Furniture", "Tables", 2),
    (3, "Pen", "Office Supplies", "Pens", 4),
]
ORDERS = [
    (100, 10, 1, "3/1/2021", "5/1/2021", "20,00", 2, "0", "1,00", "10,00", 1),
    (100, 10, 2, "3/1/2021", None, "5,00", 1, "0,1", "1,00", "5,00", 1),
    (101, 20, 1, "04-02-2022", "01.02.2022", "10,00", 1, "0", "2,00", "10,00", 1),
    (100, 10, 1, "3/1/2021", "5/1/2021", "20,00", 2, "0", "1,00", "10,00", 2),  # re-sent unchanged
    (101, 20, 1, "04-02-2022", "01.02.2022", "30,00", 3, "0", "2,00", "10,00", 2),  # new quantity
    (102, 30, 2, "1/1/2023", "2/1/2023", "5,00", 1, "0", "0,5", "5,00", 2),
    (103, 40, 1, "1/3/2024", "2/3/2024", "10,00", 1, "0", "1,00", "10,00", 3),  # customer only in delivery 3
    (104, 40, 3, "1/6/2024", "2/6/2024", "1,00", 1, "0", "0,1", "1,00", 4),
]


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "customers": spark.createDataFrame(CUSTOMERS, raw_schema("customers")),
        "products": spark.createDataFrame(PRODUCTS, raw_schema("products")),
        "orders": spark.createDataFrame(ORDERS, raw_schema("orders")),
    }


@pytest.fixture(scope="module")
def refreshed(spark, raw):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    steps = {(r["delivery"], r["step_name"]): r.asDict() for r in refresh_warehouse(spark, raw, wh).collect()}
    return wh, steps


def _snapshot(wh):
    out = {}
    for t in ("silver.customers", "silver.products", "silver.orders", "gold.dim_customers", "gold.dim_products", "gold.fact_orders"):
        out[t] = sorted(tuple(r) for r in wh.read(t).collect())
    return out


def test_keys_are_stable_and_ordered(refreshed):
    wh, _ = refreshed
    dim = {r["customer_id"]: r.asDict() for r in wh.read("gold.dim_customers").collect()}
    assert {i: d["customer_key"] for i, d in dim.items()} == {10: 101, 20: 102, 30: 103, 40: 104}
    assert dim[20]["city"] == "Sevilla" and dim[10]["last_name"] == "Lee" and dim[10]["country"] == "United States"
    prods = {r["product_id"]: r["product_key"] for r in wh.read("gold.dim_products").collect()}
    assert prods == {1: 101, 2: 102, 3: 103}


def test_statuses(refreshed):
    _, steps = refreshed
    status = {k: v["step_status"] for k, v in steps.items()}
    assert status[(2, "load_silver_customers")] == "SUCCESSFUL"
    assert (steps[(2, "load_silver_customers")]["rows_updated"], steps[(2, "load_silver_customers")]["rows_inserted"]) == (1, 1)
    assert status[(3, "load_silver_customers")] == "FAILED"
    assert status[(3, "load_gold_dim_customers")] == "SKIPPED"
    assert status[(3, "load_gold_fact_orders")] == "SKIPPED"
    assert status[(3, "load_silver_products")] == "NO_OPERATION"
    assert status[(4, "load_gold_fact_orders")] == "SUCCESSFUL"
    assert steps[(2, "load_silver_orders")]["rows_to_load"] == 2  # new quantity and a new line
    assert steps[(2, "load_gold_fact_orders")]["rows_inserted"] == 1  # the new quantity stays out of gold
    assert steps[(4, "load_gold_fact_orders")]["rows_inserted"] == 2  # delivery 3's line arrives with its customer


def test_fact_keeps_first_version(refreshed):
    wh, _ = refreshed
    fact = {(r["order_id"], r["product_key"]): r.asDict() for r in wh.read("gold.fact_orders").collect()}
    assert fact[(101, 101)]["quantity"] == 1
    assert len(fact) == 6
    assert len(wh.read("silver.orders").collect()) == 7


def test_rerun_is_a_noop(spark, raw, refreshed):
    wh, _ = refreshed
    before = _snapshot(wh)
    rows = rerun_delivery(spark, raw, wh, 4).collect()
    assert len(rows) == 9
    for r in rows:
        if r["ingest_layer"] == "bronze":
            assert r["step_status"] == "SUCCESSFUL"
        else:
            assert r["step_status"] == "NO_OPERATION"
            assert (r["rows_to_load"], r["rows_updated"], r["rows_inserted"], r["rows_loaded"], r["rows_diff"]) == (0, 0, 0, 0, 0)
    assert _snapshot(wh) == before


def test_resume_equals_one_run(spark, raw, refreshed):
    wh, _ = refreshed
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stops = 0
    while True:
        try:
            refresh_warehouse(spark, raw, Warehouse(spark, root), max_steps=5)
            break
        except Interrupted:
            stops += 1
    assert stops >= 5
    resumed = _snapshot(Warehouse(spark, root))
    full = _snapshot(wh)
    def without_load_time(rows):
        return sorted(r[:-1] for r in rows)

    for t in full:
        if t.startswith("silver"):
            # dwh_create_date is the load time of each run
            assert without_load_time(resumed[t]) == without_load_time(full[t]), t
        else:
            assert resumed[t] == full[t], t


def test_same_tables_with_key_broadcasts(spark, raw, refreshed, monkeypatch):
    from ledgerstar.operators import incremental

    # Restrict every big table, however small, to exercise the broadcast path.
    monkeypatch.setattr(incremental, "RESTRICT_MIN_ROWS", 0)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    refresh_warehouse(spark, raw, wh)
    restricted, plain = _snapshot(wh), _snapshot(refreshed[0])
    for t in plain:
        cut = (lambda rows: sorted(r[:-1] for r in rows)) if t.startswith("silver") else sorted
        assert cut(restricted[t]) == cut(plain[t]), t


def test_bucketed_history_is_never_shuffled(spark, raw, refreshed, monkeypatch):
    """Large segments lie in buckets: same tables, and a delivery is matched without moving them."""
    from ledgerstar.operators.incremental import flag_unmatched
    from ledgerstar.plans import loads, store

    monkeypatch.setattr(store, "BUCKETED_ROWS", 2)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    refresh_warehouse(spark, raw, wh)
    bucketed, plain = _snapshot(wh), _snapshot(refreshed[0])
    for t in plain:
        cut = (lambda rows: sorted(r[:-1] for r in rows)) if t.startswith("silver") else sorted
        assert cut(bucketed[t]) == cut(plain[t]), t
    history = wh.history("silver.orders")
    assert len(history) == 2 and sum(part.count() for part in history) == len(plain["silver.orders"])

    settings = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        lines = loads.silver_order_lines(raw["orders"].drop("delivery"))
        flagged = flag_unmatched(lines, history[:1], ["order_id", "product_id"], ["customer_id", "quantity"])
        plan = flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1 and "dwh_row_hash" not in plan


def test_large_deliveries_are_placed_by_order_only_once(spark, raw, refreshed, monkeypatch):
    """With more customers than can be broadcast: same tables, and whole order lines stay in their buckets."""
    from ledgerstar.operators.star import customer_keys_by_order, resolve_fact_keys
    from ledgerstar.plans import loads, store

    monkeypatch.setattr(store, "BUCKETED_ROWS", 2)
    monkeypatch.setattr(loads, "BROADCAST_DIMENSION_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        refresh_warehouse(spark, raw, wh)
        lines = wh.history("silver.orders")[0]
        buckets = wh.buckets_for(2)
        customers = customer_keys_by_order(lines, wh.read("gold.dim_customers"), buckets)
        facts = resolve_fact_keys(lines, customers, F.broadcast(wh.read("gold.dim_products"))).repartition(buckets, "order_id")
        plan = facts._jdf.queryExecution().executedPlan().toString()
        copies = lines.groupBy("order_id", "product_id").count()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The pairs of order and customer by customer, the dimension, and the keys back by order.
    assert plan.count("Exchange hashpartitioning") == 3 and "Exchange" not in copies
    placed, plain = _snapshot(wh), _snapshot(refreshed[0])
    for t in plain:
        cut = (lambda rows: sorted(r[:-1] for r in rows)) if t.startswith("silver") else sorted
        assert cut(placed[t]) == cut(plain[t]), t


def test_first_load_is_matched_with_nothing_and_large_segments_shuffle_no_hash(spark, monkeypatch):
    from ledgerstar.functions.hashing import row_fingerprint
    from ledgerstar.operators.incremental import small_dimension
    from ledgerstar.plans import store

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert wh.history("silver.orders") == [] and wh.history("gold.fact_orders") == []
    monkeypatch.setattr(store, "BUCKETED_ROWS", 2)
    lines = spark.range(4).select(*(F.col("id").cast(f.dataType).alias(f.name) if f.dataType.typeName() == "long" else F.lit(None).cast(f.dataType).alias(f.name) for f in store.TABLE_SCHEMAS["silver.orders"]))
    hashed = {"dwh_row_hash": row_fingerprint(["order_id"])}
    written = wh.read("silver.orders", [wh.write_segment(lines, "silver.orders", 4, hashed)])
    assert written.where(F.col("dwh_row_hash") == row_fingerprint(["order_id"])).count() == 4
    keys = spark.range(3)
    assert "ResolvedHint" in small_dimension(keys, 3)._jdf.queryExecution().analyzed().toString()
    assert small_dimension(keys, 10**9) is keys


def test_orphan_order_blocks_the_fact_load(spark):
    orders = [(200, 10, 99, "1/1/2021", None, "1,00", 1, "0", "0", "1,00", 1)]
    raw = {
        "customers": spark.createDataFrame([CUSTOMERS[1]], raw_schema("customers")),
        "products": spark.createDataFrame([PRODUCTS[0]], raw_schema("products")),
        "orders": spark.createDataFrame(orders, raw_schema("orders")),
    }
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    steps = {r["step_name"]: r for r in refresh_warehouse(spark, raw, wh).collect()}
    assert steps["load_silver_orders"]["step_status"] == "SUCCESSFUL"
    assert steps["load_gold_fact_orders"]["step_status"] == "FAILED"
    assert wh.read("gold.fact_orders").count() == 0
    errors = wh.log("step_error")
    assert errors and "product_key" in errors[0]["err_message"]


def test_unreadable_value_fails_one_step_only(spark):
    # Made-up line whose shipping date is no date.
    orders = [(100, 10, 1, "3/1/2021", "Cancelled", "20,00", 2, "0", "1,00", "10,00", 1), ORDERS[4]]
    raw = {
        "customers": spark.createDataFrame(CUSTOMERS[:2], raw_schema("customers")),
        "products": spark.createDataFrame(PRODUCTS[:2], raw_schema("products")),
        "orders": spark.createDataFrame(orders, raw_schema("orders")),
    }
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    steps = {(r["delivery"], r["step_name"]): r["step_status"] for r in refresh_warehouse(spark, raw, wh).collect()}
    assert "FAILED" in steps.values() and steps[(1, "load_silver_orders")] in ("FAILED", "SKIPPED")
    assert steps[(2, "load_silver_orders")] == "SUCCESSFUL"


def test_broken_write_is_tried_again(spark, raw, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    def full_disk(self, df, location):
        raise OSError("No space left on device")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "write", full_disk)
        with pytest.raises(OSError, match="No space"):
            refresh_warehouse(spark, raw, wh, deliveries=[1])
    steps = refresh_warehouse(spark, raw, wh, deliveries=[1]).collect()
    assert len(steps) == 9 and {r["step_status"] for r in steps} == {"SUCCESSFUL"}


def test_each_rerun_is_a_job_of_its_own(spark, raw, refreshed):
    wh, _ = refreshed
    assert len(rerun_delivery(spark, raw, wh, 4).collect()) == 9
    assert len(rerun_delivery(spark, raw, wh, 4).collect()) == 9
    runs = {j["run_key"] for j in wh.log("job_run") if j["run_key"].startswith("rerun-4-")}
    assert len(runs) >= 2


def test_a_delivery_that_arrives_later_is_loaded(spark, scratch):
    from ledgerstar.plans import jobs

    def land(deliveries, mode):
        for name, kind, rows in (("customers_raw", "customers", CUSTOMERS), ("products_raw", "products", PRODUCTS), ("orders_raw", "orders", ORDERS)):
            found = [r for r in rows if r[-1] in deliveries]
            spark.createDataFrame(found, raw_schema(kind)).write.mode(mode).parquet(f"{scratch}/{name}.parquet")

    land({1}, "errorifexists")
    assert jobs.load_silver_orders(spark, scratch).count() == 3
    land({2}, "append")
    assert jobs.load_silver_orders(spark, scratch).count() == 5


def test_audit_summary_counts_failed_and_skipped_steps(refreshed):
    wh, steps = refreshed
    rows = {r["delivery"]: r.asDict() for r in load_audit_summary(wh).collect()}
    assert {d: r["job_status"] for d, r in rows.items()} == {1: "SUCCESSFUL", 2: "SUCCESSFUL", 3: "FAILED", 4: "SUCCESSFUL"}
    assert (rows[3]["steps_failed"], rows[3]["steps_skipped"]) == (1, 2)
    for d, row in rows.items():
        assert sum(row[f"steps_{s}"] for s in ("successful", "no_operation", "failed", "skipped")) == 9
        assert row["rows_loaded"] == sum(s["rows_loaded"] or 0 for (of, _), s in steps.items() if of == d)


def test_layers_as_separate_jobs(spark, raw, refreshed, scratch):
    """Without failures both ways agree; a failed silver job holds no gold step back."""
    whole, steps = refreshed
    wh = Warehouse(spark, scratch)
    got = {(r["delivery"], r["ingest_layer"], r["ingest_table"]): r.asDict() for r in refresh_layers(wh, raw).collect()}
    assert len(got) == 36
    for step in steps.values():
        layered = got[step["delivery"], step["ingest_layer"], step["ingest_table"]]
        if step["delivery"] < 3:
            assert layered == {k: v for k, v in step.items() if k != "step_name"}
    assert got[3, "silver", "customers"]["step_status"] == "FAILED"
    assert {s["step_status"] for (d, layer, _), s in got.items() if (d, layer) == (3, "gold")}.isdisjoint({"SKIPPED"})
    jobs = {(j["delivery"], j["job_scope"]): j["job_status"] for j in wh.log("job_run") if j["job_status"] != "RUNNING"}
    assert len(jobs) == 12 and jobs[3, "silver"] == "FAILED" and jobs[4, "gold"] == "SUCCESSFUL"


def test_failed_deliveries_run_again_as_new_jobs(raw, refreshed):
    wh, _ = refreshed
    before = _snapshot(wh)
    rows = rerun_failed_deliveries(wh, raw, rounds=2).collect()
    assert {(r["round"], r["delivery"]) for r in rows} == {(1, 3), (2, 3)} and len(rows) == 18
    status = {(r["round"], r["ingest_layer"], r["ingest_table"]): r["step_status"] for r in rows}
    assert status[1, "silver", "customers"] == status[2, "silver", "customers"] == "FAILED"
    assert status[2, "gold", "fact_orders"] == "SKIPPED"
    assert _snapshot(wh) == before


@pytest.mark.parametrize("bucketed_rows", [2, 5_000_000])
def test_order_lines_are_stored_without_their_hash(spark, raw, monkeypatch, bucketed_rows):
    from ledgerstar.functions.hashing import row_fingerprint
    from ledgerstar.plans import store

    monkeypatch.setattr(store, "BUCKETED_ROWS", bucketed_rows)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    refresh_warehouse(spark, raw, wh)
    stored = spark.read.parquet(*wh.table_locations("silver.orders"))
    assert stored.count() > 0 and stored.where("dwh_row_hash is not null").count() == 0
    right = F.col("dwh_row_hash") == row_fingerprint(["order_id", "customer_id", "product_id", "quantity"], upper=False)
    for lines in (wh.read("silver.orders"), *wh.history("silver.orders")):
        assert lines.count() > 0 and lines.where(~F.coalesce(right, F.lit(False))).count() == 0


def test_stored_order_lines_stay_in_place_when_compared_with_later_deliveries(spark, raw, monkeypatch):
    from ledgerstar.plans import store
    from ledgerstar.plans.corrections import restated_order_lines
    from ledgerstar.plans.star import read_star

    monkeypatch.setattr(store, "BUCKETED_ROWS", 2)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    refresh_warehouse(spark, raw, wh)
    history = wh.history("gold.fact_orders")
    plans = []

    def stage(rows, name):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    # A made-up last delivery states every line again, with one more unit.
    again = raw["orders"].withColumns({"quantity": F.col("quantity") + 1, "delivery": F.lit(9)})
    orders = raw["orders"].unionByName(again.dropDuplicates(["order_id", "product_id"]))
    plain = restated_order_lines(read_star(wh), orders, lambda rows, name: rows).collect()
    placed = restated_order_lines(read_star(wh), orders, lambda rows, name: rows, history, wh.buckets_for(2)).collect()
    assert plain and sorted(placed) == sorted(plain)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        restated_order_lines(read_star(wh), raw["orders"], stage, history[:1], wh.buckets_for(2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only the delivered lines are moved.
    assert "Bucketed: true" in plans[0] and plans[0].count("Exchange hashpartitioning") == 1
