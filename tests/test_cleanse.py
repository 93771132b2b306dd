from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerstar.functions.rounding import r2, truncated_div
from ledgerstar.operators.cleanse import clean_customers, clean_products, parse_orders, repair_order_amounts
from ledgerstar.operators.quality import dq_counts, order_checks
from ledgerstar.schemas import CUSTOMERS_RAW, ORDERS_RAW, PRODUCTS_RAW

# (sales, discount, profit, quantity, unit_price) -> (gross, price, net, failed checks)
REPAIR_CASES = [
    (("20,00", "0,10", "3", 2, "10,00"), (D("20.000"), D("10.000"), D("18.000"), set())),
    ((None, "0", "3", 2, "10,00"), (D("20.000"), D("10.000"), D("20.000"), set())),
    (("25,00", "0", "3", 2, "10,00"), (D("20.000"), D("10.000"), D("20.000"), set())),
    (("20,00", "0", "3", 2, "-10,00"), (D("20.000"), D("10.000"), D("20.000"), set())),
    (("20,00", "0", "3", 2, None), (D("20.000"), D("10.000"), D("20.000"), set())),
    (("-20,00", "0", "3", 2, "0"), (D("-20.000"), D("10.000"), D("-20.000"), {"INVALID_GROSS_SALES", "INVALID_QUANTITY", "INVALID_UNIT_PRICE", "INVALID_PROFIT"})),
    (("10,00", "0", "3", 3, None), (D("10.000"), D("3.333"), D("10.000"), {"INVALID_GROSS_SALES", "INVALID_QUANTITY", "INVALID_UNIT_PRICE"})),
    (("20,00", "0", "3", 0, None), (D("20.000"), None, D("20.000"), {"INVALID_QUANTITY", "INVALID_UNIT_PRICE"})),
    (("20,00", "0", "3", 0, "10,00"), (D("0.000"), D("10.000"), D("0.000"), {"INVALID_GROSS_SALES", "INVALID_QUANTITY", "INVALID_PROFIT"})),
    (("20,00", "0", "3", -2, "10,00"), (D("20.000"), D("10.000"), D("20.000"), {"INVALID_GROSS_SALES", "INVALID_QUANTITY", "INVALID_UNIT_PRICE"})),
    ((None, "0", "3", 2, None), (None, None, None, {"INVALID_GROSS_SALES", "INVALID_UNIT_PRICE"})),
    (("20,00", "0,50", "10", 2, "10,00"), (D("20.000"), D("10.000"), D("10.000"), {"INVALID_PROFIT"})),
]


def _order(i, sales, discount, profit, quantity, price, order_date="3/1/2021"):
    return (i, 1, 100 + i, order_date, None, sales, quantity, discount, profit, price)


@pytest.mark.parametrize("case", range(len(REPAIR_CASES)))
def test_repair_rules_and_checks(spark, case):
    (sales, discount, profit, qty, price), (gross, rprice, net, failed) = REPAIR_CASES[case]
    raw = spark.createDataFrame([_order(case, sales, discount, profit, qty, price)], ORDERS_RAW)
    row = repair_order_amounts(parse_orders(raw)).collect()[0]
    assert (row["gross_sales"], row["unit_price"], row["net_sales"]) == (gross, rprice, net)
    counts = dq_counts(repair_order_amounts(parse_orders(raw)), order_checks())
    assert {k for k, v in counts.items() if k.startswith("INVALID") and v} == failed


def test_dates_accept_padding_and_separators(spark):
    forms = ["3/1/2021", "03/01/2021", "03-01-2021", "03.01.2021", " 3/1/2021 "]
    raw = spark.createDataFrame([_order(i, "1,00", "0", "0", 1, "1,00", d) for i, d in enumerate(forms)], ORDERS_RAW)
    dates = {r["order_date"].isoformat() for r in parse_orders(raw).collect()}
    assert dates == {"2021-01-03"}


@pytest.mark.parametrize("bad_date", ["31/02/2024", "3/1/21", "2021-01-03x"])
def test_unreal_date_fails_the_job(spark, bad_date):
    raw = spark.createDataFrame([_order(1, "1,00", "0", "0", 1, "1,00"), _order(2, "1,00", "0", "0", 1, "1,00", bad_date)], ORDERS_RAW)
    with pytest.raises(Exception, match="unparseable date"):
        parse_orders(raw).collect()


@pytest.mark.parametrize("bad_amount", ["1.234,50", "1e5", "12,3,4", "abc"])
def test_amount_with_thousands_separator_fails(spark, bad_amount):
    raw = spark.createDataFrame([_order(1, bad_amount, "0", "0", 1, "1,00")], ORDERS_RAW)
    with pytest.raises(Exception, match="unparseable amount"):
        parse_orders(raw).collect()


def test_amounts_round_half_away_from_zero(spark):
    raw = spark.createDataFrame([_order(1, "1234,505", "0", "-0,005", 1, "+3")], ORDERS_RAW)
    r = parse_orders(raw).collect()[0]
    assert (r["gross_sales"], r["profit"], r["unit_price"]) == (D("1234.51"), D("-0.01"), D("3.00"))


def test_clean_customers_is_idempotent_and_spells_usa(spark):
    # Made-up customers for the test.
    rows = [
        (1, "  Ana ", "Ruiz ", 123, " berlin", " usa ", 5),
        (2, "Zoë", "O'Neil", None, None, "U.S.A.", -1),
        (3, None, "X", 1, "Paris", None, None),
        (4, "a  b", "c", 1, "x", "  ", 1),
        (4, "a  b", "c", 1, "x", "  ", 1),
    ]
    raw = spark.createDataFrame(rows, CUSTOMERS_RAW)
    once = clean_customers(raw)
    out = sorted(once.collect(), key=lambda r: (r["customer_id"], repr(r)))
    assert [r["country"] for r in out] == ["United States", "U.S.A.", None, "", ""]
    assert out[0]["first_name"] == "Ana" and out[0]["city"] == "berlin" and out[3]["first_name"] == "a  b"
    assert sorted(clean_customers(once).collect()) == sorted(once.collect())


def test_clean_products_keeps_spelling(spark):
    raw = spark.createDataFrame([(1, " Desk ", " technology", "Tech "), (None, None, None, None)], PRODUCTS_RAW)
    out = {r["product_id"]: r for r in clean_products(raw).collect()}
    assert (out[1]["product_name"], out[1]["category"], out[1]["sub_category"]) == ("Desk", "technology", "Tech")
    assert out[None]["category"] is None


def test_r2_and_truncated_division(spark):
    df = spark.createDataFrame([(1.005, 7, 2), (-2.675, -7, 2), (0.125, 1, 0), (None, None, 3)], "x double, a long, b long")
    got = df.select(r2(F.col("x")).alias("r"), truncated_div(F.col("a"), F.col("b")).alias("t")).collect()
    # The scaled value is formed in floating point first: 1.005 * 100 falls just below
    # 100.5, while 2.675 * 100 is exactly 267.5.
    assert [r["r"] for r in got] == [1.0, -2.68, 0.13, None]
    assert [r["t"] for r in got] == [3, -3, None, None]
