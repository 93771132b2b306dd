"""Reports for the people who run campaigns, ranges and prices: which customers to address, how each
product does, and why sales changed against the year before.

All read the :class:`~ledgerstar.plans.star.Star`. ``stage`` writes a DataFrame to shared storage
and reads it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.rounding import ratio
from ledgerstar.plans.corrections import returned_lines
from ledgerstar.plans.star import Star

MONEY_TOTAL = "decimal(20,2)"
SCORES = 5

Stage = Callable[[DataFrame, str], DataFrame]


def _total(amount: Column, kind: str = MONEY_TOTAL) -> Column:
    """Exact sum, 0 where there is nothing to add."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(kind)


def score_by_rank(rows: DataFrame, column: str, worst_first: Column, stage: Stage) -> DataFrame:
    """One row per distinct ``column`` value with its ``score`` from 1 to 5: the fifth of all rows
    that the share of strictly worse values falls into.

    Rows are counted per value; the values lie in range partitions, each of which adds the count of
    those before it. No task sees all values."""
    counted = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = stage(counted.repartitionByRange(worst_first).withColumn("_part", F.spark_partition_id()), f"{column}_values")
    parts = ranged.groupBy("_part").agg(F.sum("_rows").alias("_in_part"))
    # One row per partition: these windows run over a bounded input.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = parts.select("_part", F.coalesce(F.sum("_in_part").over(before), F.lit(0)).alias("_before"), F.sum("_in_part").over(everything).alias("_all"))
    within = F.sum("_rows").over(Window.partitionBy("_part").orderBy(worst_first)) - F.col("_rows")
    placed = ranged.withColumn("_within", within).join(F.broadcast(offsets), "_part")
    return placed.select(column, F.expr(f"cast(1 + {SCORES} * (_before + _within) div _all as int)").alias("score"))


def customer_segments(star: Star, stage: Stage) -> DataFrame:
    """Customers with orders, scored by how recently, how often and for how much they ordered.

    Equal values get equal scores. The number of customers and their sales per combination of
    scores are staged as ``customer_segments``."""
    latest = star.fact_orders.agg(F.max("order_date")).scalar()
    bought = star.fact_orders.groupBy("customer_key").agg(
        F.date_diff(latest, F.max("order_date")).alias("days_since_last_order"),
        F.count_distinct("order_id").alias("total_orders"),
        _total(F.col("net_sales")).alias("total_net_sales"),
    )
    scored = stage(bought.join(star.dim_customers.select("customer_key", "customer_id"), "customer_key"), "customer_orders")
    values = scored
    for column, score in (("days_since_last_order", "recency_score"), ("total_orders", "frequency_score"), ("total_net_sales", "sales_score")):
        worst_first = F.col(column).desc() if score == "recency_score" else F.col(column).asc()
        scored = scored.join(score_by_rank(values, column, worst_first, stage).withColumnRenamed("score", score), column)
    scores = ["recency_score", "frequency_score", "sales_score"]
    scored = stage(scored.select("customer_id", *values.columns[1:-1], *scores), "scored_customers")
    stage(scored.groupBy(*scores).agg(F.count(F.lit(1)).alias("customers"), _total(F.col("total_net_sales")).alias("total_net_sales")), "customer_segments")
    return scored


def product_performance(star: Star, returns: DataFrame, stage: Stage) -> DataFrame:
    """What each product sold, to how many customers, how its sales develop, what came back, and
    its weight in its sub-category. Products never sold have zero totals and no dates."""
    this_month = F.trunc(star.fact_orders.agg(F.max("order_date")).scalar(), "month")
    last_year, year_before = F.add_months(this_month, -11), F.add_months(this_month, -23)
    date, sales = F.col("order_date"), F.col("net_sales")
    sold = star.fact_orders.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("total_orders"),  # the fact holds a product once per order
        F.count_distinct("customer_key").alias("total_customers_ordered"),
        _total(F.col("quantity"), "long").alias("total_quantity"),
        _total(F.col("gross_sales")).alias("total_gross_sales"),
        _total(sales).alias("total_net_sales"),
        _total(F.col("profit")).alias("total_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        _total(F.when(date >= last_year, sales)).alias("last_year_net_sales"),
        _total(F.when((date >= year_before) & (date < last_year), sales)).alias("previous_year_net_sales"),
    )
    back = returned_lines(star, returns, stage).groupBy("product_id").agg(
        _total(F.col("units"), "long").alias("returned_quantity"), _total(F.col("refund")).alias("refunds")
    )
    each = star.dim_products.join(sold, "product_key", "left").join(back, "product_id", "left")
    each = stage(each.na.fill(0, [c for c in sold.columns[1:] + back.columns[1:] if not c.endswith("_date")]), "products")
    group = ["category", "sub_category"]
    groups = each.groupBy(*(F.col(c).alias(f"_{c}") for c in group)).agg(_total(F.col("total_net_sales")).alias("_group_sales"))
    same = F.col("category").eqNullSafe(F.col("_category")) & F.col("sub_category").eqNullSafe(F.col("_sub_category"))
    previous = F.col("previous_year_net_sales")
    return each.join(groups, same).select(
        "product_id",
        "product_name",
        *group,
        "total_orders",
        "total_customers_ordered",
        "total_quantity",
        "total_gross_sales",
        "total_net_sales",
        "total_profit",
        "returned_quantity",
        "refunds",
        "first_order_date",
        "last_order_date",
        "last_year_net_sales",
        "previous_year_net_sales",
        ratio(F.col("last_year_net_sales") - previous, previous, 100.0).alias("change_year_pct"),
        ratio(F.col("total_net_sales"), F.col("_group_sales"), 100.0).alias("subcategory_sales_pct"),
    )


def sales_change_drivers(star: Star) -> DataFrame:
    """Net sales per sub-category and quarter against the same quarter a year before, and what
    changed them: units sold (``volume_effect``), prices and discounts (``price_effect``), or
    products sold in only one of the two quarters (``assortment_effect``)."""
    quarter = F.trunc("order_date", "quarter")
    first, last = (star.fact_orders.agg(f(quarter)).scalar() for f in (F.min, F.max))
    sold = star.fact_orders.groupBy("product_key", quarter.alias("quarter")).agg(F.sum("quantity").alias("q"), F.sum("net_sales").alias("n"))
    # Each quarter's figures count for itself and, as those of the year before, for a later one.
    own = sold.select("product_key", "quarter", "q", "n", F.lit(0).alias("q0"), F.lit(0).alias("n0"))
    later = sold.select("product_key", F.add_months("quarter", 12), F.lit(0), F.lit(0), "q", "n")
    both = own.union(later).groupBy("product_key", "quarter").agg(*(F.sum(c).alias(c) for c in ("q", "n", "q0", "n0")))
    both = both.where((F.col("quarter") >= F.add_months(first, 12)) & (F.col("quarter") <= last))
    kept = (F.col("q") > 0) & (F.col("q0") > 0)
    q, n, q0, n0 = (F.col(c).cast("double") for c in ("q", "n", "q0", "n0"))
    effects = {"volume_effect": F.when(kept, (q - q0) * n0 / q0), "price_effect": F.when(kept, n - q * n0 / q0), "assortment_effect": F.when(~kept, n - n0)}
    named = both.join(star.dim_products.select("product_key", "category", "sub_category"), "product_key")
    return (
        named.groupBy("category", "sub_category", "quarter")
        .agg(
            _total(F.col("n")).alias("net_sales"),
            _total(F.col("n0")).alias("previous_net_sales"),
            *(F.round(F.coalesce(F.sum(e), F.lit(0.0)), 6).alias(name) for name, e in effects.items()),
        )
        .select(
            "category",
            "sub_category",
            F.year("quarter").alias("order_date_year"),
            F.quarter("quarter").alias("order_date_quarter"),
            "net_sales",
            "previous_net_sales",
            (F.col("net_sales") - F.col("previous_net_sales")).cast(MONEY_TOTAL).alias("net_sales_change"),
            *effects,
        )
        .orderBy("category", "sub_category", "order_date_year", "order_date_quarter")
    )
