"""Corrections that reach the warehouse after an order line was loaded: returned goods, and
lines that a later delivery states again with other figures.

The star keeps the first loaded version of each line. These jobs compare it with what came
later and write what cannot be matched to tables of their own, for follow-up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.parse import parse_amount
from ledgerstar.functions.rounding import ratio
from ledgerstar.operators import cleanse
from ledgerstar.operators.incremental import small_dimension
from ledgerstar.plans.star import Star
from ledgerstar.schemas import GOLD_MONEY, PARSED_MONEY

MONEY_TOTAL = "decimal(20,2)"
COMPARED = ("quantity", "gross_sales", "net_sales", "profit")

Stage = Callable[[DataFrame, str], DataFrame]


def _lines_by_product_id(star: Star, lines: DataFrame | None = None) -> DataFrame:
    """Fact lines (all, or ``lines`` of them) with the product's natural id, by which extracts name it."""
    ids = star.dim_products.select("product_key", "product_id")
    if "products" in star.rows:
        ids = small_dimension(ids, star.rows["products"])
    return (star.fact_orders if lines is None else lines).join(ids, "product_key")


def returned_lines(star: Star, returns: DataFrame, stage: Stage) -> DataFrame:
    """``refund`` and ``units`` of each order line that has returns (``order_id``, ``product_id``).

    The latest delivery's version of a return counts. Returns without an order line are staged
    as ``unmatched_returns``. A NULL refund or quantity adds nothing."""
    version = F.struct("delivery", "order_id", "product_id", "quantity", parse_amount("refund", PARSED_MONEY).alias("refund"))
    latest = returns.groupBy("return_id").agg(F.max(version).alias("_r")).select("return_id", "_r.*")
    lines = _lines_by_product_id(star)
    keys = lines.select("order_id", "product_id", F.lit(True).alias("_known"))
    checked = stage(latest.join(keys, ["order_id", "product_id"], "left"), "returns")
    stage(checked.where("_known is null").drop("_known"), "unmatched_returns")
    return checked.where("_known").groupBy("order_id", "product_id").agg(F.sum("refund").alias("refund"), F.sum("quantity").alias("units"))


def net_sales_after_returns(star: Star, returns: DataFrame, stage: Stage) -> DataFrame:
    """Net sales per order month less the refunds for its lines, whenever they were paid."""
    paid = returned_lines(star, returns, stage).select(
        "order_id", "product_id", F.col("refund").alias("_refund"), F.col("units").alias("_units"), F.lit(1).alias("_returned")
    )
    months = (
        _lines_by_product_id(star).join(paid, ["order_id", "product_id"], "left")
        .groupBy(F.year("order_date").alias("order_date_year"), F.month("order_date").alias("order_date_month"))
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.coalesce(F.sum("net_sales"), F.lit(0)).cast(MONEY_TOTAL).alias("net_sales"),
            F.coalesce(F.sum("_refund"), F.lit(0)).cast(MONEY_TOTAL).alias("refunds"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("returned_quantity"),
            F.count("_returned").alias("lines_returned"),
        )
    )
    return months.select(
        "order_date_year",
        "order_date_month",
        "order_lines",
        "net_sales",
        "refunds",
        (F.col("net_sales") - F.col("refunds")).cast(MONEY_TOTAL).alias("net_sales_after_returns"),
        "returned_quantity",
        "lines_returned",
        ratio(F.col("lines_returned"), F.col("order_lines"), 100.0).alias("return_rate_pct"),
    ).orderBy("order_date_year", "order_date_month")


def restated_order_lines(
    star: Star, raw_orders: DataFrame, stage: Stage, parts: Sequence[DataFrame] = (), buckets: int | None = None
) -> DataFrame:
    """Fact lines whose latest delivered version has another quantity or other amounts.

    A line for which that delivery holds several different versions is ambiguous: it is staged
    as ``ambiguous_lines`` and not returned.

    ``parts`` are the fact lines by the way they are stored. Those in ``buckets`` buckets of the order
    id stay there: only the delivered lines are moved."""
    sent = cleanse.repair_order_amounts(cleanse.parse_orders(raw_orders.where("order_id is not null and product_id is not null")))
    values = F.struct("quantity", *(F.col(c).cast(GOLD_MONEY).alias(c) for c in COMPARED[1:]))
    # Placed once; both aggregations below then need no further shuffle.
    placing = (buckets, "order_id") if buckets else ("order_id", "product_id")
    versions = (
        sent.select("order_id", "product_id", "delivery", values.alias("_v"))
        .repartition(*placing)
        .groupBy("order_id", "product_id", "delivery")
        .agg(F.min("_v").alias("latest"), F.max("_v").alias("other"))
        .groupBy("order_id", "product_id")
        .agg(F.max(F.struct("delivery", "latest", "other")).alias("_last"))
        .select("order_id", "product_id", "_last.*")
    )
    loaded = [
        _lines_by_product_id(star, part).select("order_id", "product_id", F.struct(*COMPARED).alias("loaded"))
        for part in parts or [star.fact_orders]
    ]
    matched = reduce(DataFrame.unionByName, [lines.join(versions, ["order_id", "product_id"]) for lines in loaded])
    compared = matched.withColumn("ambiguous", ~F.col("latest").eqNullSafe(F.col("other")))
    differing = stage(compared.where(F.col("ambiguous") | ~F.col("latest").eqNullSafe(F.col("loaded"))), "differing_lines")
    stage(differing.where("ambiguous").drop("ambiguous"), "ambiguous_lines")
    pairs = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in COMPARED for side in ("loaded", "latest")]
    change = F.col("latest.net_sales") - F.col("loaded.net_sales")
    return differing.where("not ambiguous").select(
        "order_id",
        "product_id",
        F.col("delivery").alias("latest_delivery"),
        *pairs,
        change.cast(MONEY_TOTAL).alias("net_sales_change"),
    )
