"""Plan shape and properties of the reports: built-in expressions only, rank filters
pushed below the final window, pruned scans, totals that add up, and results that do
not depend on how the input is partitioned."""

import os
import tempfile
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerstar.functions import measures
from ledgerstar.operators.cleanse import clean_customers
from ledgerstar.plans import analyses, reports
from ledgerstar.plans.report_sql import REPORT_SQL
from ledgerstar.plans.star import Star, build_warehouse, read_star
from ledgerstar.schemas import CUSTOMERS_RAW

TOP_N = [n for n in REPORT_SQL if n.startswith(("top_", "best_"))]


@pytest.fixture(scope="module")
def star(spark, data_dir):
    wh = build_warehouse(spark, os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return read_star(wh)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_no_python_evaluation(star, name):
    plan = _plan(getattr(reports, name)(star))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_headline_counts_hold_no_line_twice(star):
    """Several distinct counts in one aggregate would copy every order line for each of them."""
    assert "Expand" not in _plan(reports.kpi_values(star))


@pytest.mark.parametrize("name", ["sales_by_product_year", "sales_by_country", "sales_by_month"])
def test_breakdowns_hold_no_line_twice(star, name):
    assert "Expand" not in _plan(getattr(reports, name)(star))


def test_customer_figures_hold_no_line_twice(star):
    plans = []

    def stage(rows, name):
        plans.append(_plan(rows))
        return rows

    analyses.customer_performance(star, stage)
    assert plans and not any("Expand" in plan for plan in plans)


@pytest.mark.parametrize("name", ["sales_by_subcategory_year", "sales_by_country", "top_countries_by_orders"])
def test_many_order_lines_are_counted_in_parts_of_bounded_size(star, monkeypatch, name):
    few = getattr(reports, name)(star).collect()
    monkeypatch.setattr(measures, "DEALT_LINES", 1)
    monkeypatch.setattr(measures, "LINES_PER_PART", star.rows["orders"] // 7)
    many = getattr(reports, name)(star)
    assert ", 7), REPARTITION_BY_NUM" in _plan(many)
    assert many.collect() == few


def test_orders_are_counted_before_customers_are_named(star):
    """Else the join brings all lines of the largest customer into one task."""
    plan = reports.top_customers_by_orders(star)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Join") < plan.index("Aggregate")


def test_order_lines_carry_no_product_names(star):
    """Customers are counted per number of a name; the name itself is looked up for the counts."""
    plan = reports.best_product_by_customers(star)._jdf.queryExecution().optimizedPlan().toString()
    counted = [line for line in plan.splitlines() if "Aggregate" in line and "customer_key" in line]
    assert counted and not any("product_name" in line for line in counted)


@pytest.mark.parametrize("name", sorted(n for n in TOP_N if "rank_gap" not in n and "coverage" not in n))
def test_rank_filter_is_pushed_below_the_window(star, name):
    plan = _plan(getattr(reports, name)(star))
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan, plan


def test_scans_read_only_needed_columns(star):
    df = reports.top_products_by_profit(star)
    text = df._jdf.queryExecution().executedPlan().toString()
    fact_scan = [line for line in text.splitlines() if "FileScan" in line and "profit" in line][0]
    assert "gross_sales" not in fact_scan and "order_date" not in fact_scan


def _kpis(star):
    return {r["measure_name"]: r["measure_value"] for r in reports.kpi_report(star).collect()}


def test_breakdowns_add_up_to_the_totals(star):
    k = _kpis(star)
    for report in (reports.sales_by_country, reports.sales_by_category, reports.sales_by_year, reports.sales_by_product_year):
        rows = report(star).collect()
        assert sum(r["total_gross_sales"] for r in rows) == Decimal(str(k["Total Gross Sales"])).quantize(Decimal("0.01"))
        assert sum(r["total_quantity"] for r in rows) == k["Total Quantity"]
    assert sum(r["total_customers"] for r in reports.top_countries_by_customers(star).collect()) <= k["Total Customers"]


@pytest.mark.parametrize("name", ["sales_by_city", "country_rank_matrix", "best_product_rank_gap", "top_customers_rank_gap", "kpi_report"])
def test_results_ignore_input_partitioning(star, name):
    reshaped = Star(star.dim_customers.repartition(7), star.dim_products.repartition(3), star.fact_orders.repartition(13, "order_id"))
    a = sorted((tuple(r) for r in getattr(reports, name)(star).collect()), key=repr)
    b = sorted((tuple(r) for r in getattr(reports, name)(reshaped).collect()), key=repr)
    assert a == b


# Made-up names and places with blanks, accents and mixed case.
texts = st.one_of(st.none(), st.text(alphabet=" aZéЖ-'.", max_size=8))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts, texts), min_size=1, max_size=20))
def test_cleansing_is_idempotent(spark, rows):
    data = [(i, a, b, 1, c, d, 1) for i, (a, b, c, d) in enumerate(rows)]
    once = clean_customers(spark.createDataFrame(data, CUSTOMERS_RAW))
    twice = clean_customers(once)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))
