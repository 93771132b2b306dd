"""Named business measures over fact rows.

Each measure is a pair of (aggregate expressions, finishing expression): the additive
aggregates run in one ``agg`` with partial (map-side) aggregation, exact distinct counts
each in their own; the finishing expression turns the aggregated columns into
the reported value. Sums of money stay exact decimals until a ratio needs a double.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.rounding import r2, ratio, truncated_div


def days_to_ship() -> Column:
    """Days between order and shipping; NULL when there is no shipping date."""
    return F.datediff(F.col("shipping_date"), F.col("order_date"))


def base_aggregates() -> dict[str, Column]:
    """Sums every sales breakdown needs, computed in a single pass."""
    return {
        "total_quantity": F.sum("quantity"),
        "total_gross_sales": F.sum("gross_sales"),
        "total_net_sales": F.sum("net_sales"),
        "total_profit": F.sum("profit"),
        "_discounted_gross": F.sum(F.col("gross_sales") * F.col("discount")),
        "_ship_days": F.sum(days_to_ship()),
        "_ship_lines": F.count(days_to_ship()),
    }


# Columns whose different values a sales breakdown counts, by the name of the count.
COUNTED = {"total_customers_ordered": "customer_key", "total_orders": "order_id"}
COUNTED_FOR_REACH = {"total_products_ordered": "product_key"}


def core_measures() -> dict[str, Column]:
    """The ten core measures, finished from :func:`base_aggregates` and the counts."""
    return {
        "total_customers_ordered": F.col("total_customers_ordered"),
        "total_orders": F.col("total_orders"),
        "total_quantity": F.col("total_quantity"),
        "total_gross_sales": F.col("total_gross_sales"),
        "total_net_sales": F.col("total_net_sales"),
        "total_profit": F.col("total_profit"),
        "weighted_avg_price": r2(ratio(F.col("total_gross_sales"), F.col("total_quantity"))),
        "profit_margin_pct": r2(ratio(F.col("total_profit"), F.col("total_gross_sales"), 100.0)),
        "weighted_discount_pct": r2(ratio(F.col("_discounted_gross"), F.col("total_gross_sales"), 100.0)),
        "avg_days_to_ship": truncated_div(F.col("_ship_days"), F.col("_ship_lines")),
    }


def basket_measures() -> dict[str, Column]:
    """Per-order and per-unit measures used by the product breakdowns."""
    return {
        "avg_quantity_per_order": truncated_div(F.col("total_quantity"), F.col("total_orders")),
        "avg_net_sales_per_order": r2(ratio(F.col("total_net_sales"), F.col("total_orders"))),
        "avg_profit_per_quantity": r2(ratio(F.col("total_profit"), F.col("total_quantity"))),
    }


# From this many lines on, the values to count are dealt out in parts of ``LINES_PER_PART`` lines, so that
# the values a task holds don't grow with the table. Below, each task first drops the repeats it sees.
DEALT_LINES, LINES_PER_PART = 20_000_000, 1_000_000


def _distinct_by_group(lines: DataFrame, groups: Sequence[str], name: str, column: Column, rows: int) -> DataFrame:
    if rows < DEALT_LINES:
        return lines.groupBy(*groups).agg(F.count_distinct(column).alias(name))
    values = lines.select(*groups, column.alias(name)).repartition(rows // LINES_PER_PART, *groups, name).distinct()
    return values.groupBy(*groups).agg(F.count(name).alias(name))


def measures_by_group(
    lines: DataFrame, groups: Sequence[str], sums: dict[str, Column], distinct: dict[str, Column], rows: int = 0
) -> DataFrame:
    """``lines`` grouped by the columns ``groups``, with the aggregates ``sums`` and the number of
    different values of each ``distinct`` column, by their output names. ``rows`` is the number of lines, if known.

    Each distinct count reads its own column: in one aggregate, every line would be held and moved once
    per count, with the buffers of all measures. One more grouping puts the results side by side."""
    found = [lines.groupBy(*groups).agg(*[c.alias(n) for n, c in sums.items()])] if sums else []
    found += [_distinct_by_group(lines, groups, n, c, rows) for n, c in distinct.items()]
    if len(found) == 1:
        return found[0]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return together.groupBy(*groups).agg(*[F.max(n).alias(n) for n in (*sums, *distinct)])
