"""Report edge cases on a small hand-built star (made-up members and orders)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerstar.operators.star import constraint_audit
from ledgerstar.plans import reports
from ledgerstar.plans.star import Star
from ledgerstar.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS


def _fact(order_id, customer_key, product_key, day, ship, gross, qty=1, profit="1.00"):
    g = D(gross)
    return (order_id, customer_key, product_key, day, ship, g, g, qty, D("0.00"), D(profit), g)


@pytest.fixture(scope="module")
def star(spark):
    customers = spark.createDataFrame(
        [(101, 1, "Ana", "Ruiz", 1, "Madrid", "Spain", 1), (102, 2, "Ben", "Lee", 2, "Boston", "United States", 2),
         (103, 3, "Cy", "Mo", None, None, None, None)],
        DIM_CUSTOMERS,
    )
    products = spark.createDataFrame(
        [(101, 1, "Desk", "Furniture", "Tables"), (102, 2, "Table", "Furniture", "Tables"), (103, 3, "Pen", "Office Supplies", "Pens"),
         (104, 4, "Lamp", "Technology", "Lamps")],
        DIM_PRODUCTS,
    )
    d = dt.date
    facts = [
        _fact(1, 101, 101, d(2020, 12, 31), d(2021, 1, 1), "10.00"),  # 1 day
        _fact(2, 102, 102, d(2021, 1, 1), d(2021, 1, 3), "10.00"),  # 2 days; ties with the desk
        _fact(3, 102, 103, d(2021, 1, 1), d(2020, 12, 31), "5.00"),  # -1 day
        _fact(4, 101, 103, d(2021, 1, 1), d(2020, 12, 30), "5.00"),  # -2 days
    ]
    return Star(customers, products, spark.createDataFrame(facts, FACT_ORDERS))


def test_year_scope_counts_calendar_years(star):
    r = reports.order_date_range(star).collect()[0]
    assert (r["first_order_date"], r["last_order_date"], r["order_date_scope_yr"]) == (dt.date(2020, 12, 31), dt.date(2021, 1, 1), 1)


def test_average_days_truncate_toward_zero(star):
    by_product = {r["product_name"]: r for r in reports.sales_by_product(star).collect()}
    assert by_product["Pen"]["avg_days_to_ship"] == -1  # (-1 + -2) / 2 = -1.5
    by_country = {r["country"]: r for r in reports.sales_by_country(star).collect()}
    assert by_country["United States"]["avg_days_to_ship"] == 0  # (2 - 1) / 2 = 0.5
    assert by_country["Spain"]["avg_days_to_ship"] == -0  # (1 - 2) / 2 = -0.5


def test_ties_for_first_place_keep_both(star):
    best = reports.best_product_by_sales(star).collect()
    tables = sorted(r["product_name"] for r in best if r["sub_category"] == "Tables")
    assert tables == ["Desk", "Table"]
    assert all(r["rank_sales"] == 1 for r in best)


def test_category_without_sales_ranks_last(star):
    matrix = {r["category"]: r for r in reports.category_rank_matrix(star).collect()}
    assert matrix["Technology"]["rank_sales"] == 3 and matrix["Technology"]["rank_percent_products_ordered"] == 2
    coverage = {r["category"]: r for r in reports.rank_categories_by_coverage(star).collect()}
    assert coverage["Technology"]["percent_products_ordered"] == 0.0 and coverage["Furniture"]["percent_products_ordered"] == 100.0


def test_customers_without_orders_count_in_conversion(star):
    conv = {r["country"]: r["percent_customers_ordered"] for r in reports.rank_countries_by_conversion(star).collect()}
    assert conv[None] == 0.0 and conv["Spain"] == 100.0


def test_kpis_on_the_small_star(star):
    k = {r["measure_name"]: r["measure_value"] for r in reports.kpi_report(star).collect()}
    assert k["Total Gross Sales"] == 30.0 and k["Total Orders"] == 4.0 and k["Avg Days to Ship"] == 0.0
    assert k["Highest Shipping Days"] == 2.0 and k["Lowest Shipping Days"] == -2.0
    assert k["Products Not Ordered (%)"] == 25.0 and k["Total Customers Ordered"] == 2.0


def test_column_profile_counts_nulls(star):
    nulls = {(r["table_name"], r["column_name"]): r["null_count"] for r in reports.gold_column_profile(star).collect()}
    assert len(nulls) == len(DIM_CUSTOMERS.fields) + len(DIM_PRODUCTS.fields) + len(FACT_ORDERS.fields)
    found = {column: n for (table, column), n in nulls.items() if n}
    assert found == {"postal_code": 1, "city": 1, "country": 1, "score": 1}


def test_constraint_audit_counts_every_kind(spark, star):
    """Two equal keys, a missing and an over-long name, and fact keys without a member."""
    bad = [(101, 9, None, "Roe", 1, "Rome", "Italy", 1), (105, 8, "x" * 51, "Poe", 1, "Rome", "Italy", 1)]
    customers = star.dim_customers.union(spark.createDataFrame(bad, DIM_CUSTOMERS))
    day = dt.date(2021, 1, 1)
    lost = [_fact(5, 999, 101, day, day, "1.00"), _fact(6, 999, 998, day, day, "1.00")]
    facts = star.fact_orders.union(spark.createDataFrame(lost, FACT_ORDERS))
    rows = constraint_audit(customers, star.dim_products, facts).collect()
    counts = {(r["table_name"], r["column_name"], r["constraint_type"]): r["rows_violating"] for r in rows}
    assert counts["dim_customers", "first_name", "NOT_NULL"] == counts["dim_customers", "first_name", "MAX_LENGTH"] == 1
    assert counts["dim_customers", "customer_key", "UNIQUE"] > 0
    assert counts["fact_orders", "customer_key", "FOREIGN_KEY"] == 2
    assert counts["fact_orders", "product_key", "FOREIGN_KEY"] == 1
    assert not any(n for (table, _, _), n in counts.items() if table == "dim_products")


@pytest.mark.parametrize("name", ["top_products_rank_gap", "top_customers_rank_gap", "subcategory_rank_gap", "best_product_rank_gap"])
def test_rank_gaps_start_no_job_until_read(spark, star, name):
    sc = spark.sparkContext
    sc.setJobGroup(f"build-{name}", name)
    report = getattr(reports, name)(star)
    assert not sc.statusTracker().getJobIdsForGroup(f"build-{name}")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert all(r["rank_diff"] == abs(r["rank_sales"] - r["rank_profit"]) for r in report.collect())
