"""Data-quality checks of staged silver deltas.

A check is a named aggregate that counts failing rows. A suite runs all its checks
in a single ``agg`` (one pass, partial aggregation before the shuffle), and the
report is one row per check. Critical failures reject the whole delta.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    name: str
    failed: Column | None  # aggregate expression: number of failing rows
    critical: bool
    unique: tuple[str, ...] = ()  # instead of an expression: columns whose surplus copies fail


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; a NULL condition does not fail the row."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _surplus(col: str, within: Column | None = None) -> Column:
    """Surplus copies: rows minus distinct values, NULLs ignored. ``within`` limits the rows counted."""
    scoped = F.when(F.lit(True) if within is None else within, F.col(col))
    return (F.count(scoped) - F.count_distinct(scoped)).cast("long")


def surplus_copies(df: DataFrame, columns: Sequence[str]) -> int:
    """Rows minus distinct combinations of ``columns``; NULL parts compare as equal.

    This is an aggregation of its own: beside other measures, every combination would carry their
    buffers. Rows that are placed by one of the columns are not shuffled."""
    copies = df.groupBy(*columns).agg((F.count(F.lit(1)) - 1).alias("_surplus"))
    return copies.agg(F.coalesce(F.sum("_surplus"), F.lit(0))).first()[0]


def _scoped(within: Column | None):
    """count_if restricted to the rows where ``within`` holds (all rows when None)."""
    if within is None:
        return count_if
    return lambda cond: count_if(within & cond)


def _not_in(col: str, allowed: Sequence[str]) -> Column:
    c = F.upper(F.col(col))
    return c.isNotNull() & ~c.isin(*allowed)


# Countries and categories a clean row may hold (compared upper-cased).
VALID_COUNTRIES = ["UNITED STATES", "GERMANY", "ITALY", "FRANCE"]
VALID_CATEGORIES = ["OFFICE SUPPLIES", "FURNITURE", "TECHNOLOGY"]


def customer_checks(within: Column | None = None) -> list[Check]:
    n = _scoped(within)
    return [
        Check("PK_NULL", n(F.col("customer_id").isNull()), True),
        Check("PK_DUPLICATE", _surplus("customer_id", within=within), True),
        Check("INVALID_COUNTRY", n(_not_in("country", VALID_COUNTRIES)), False),
        Check("INVALID_SCORE", n(F.col("score").isNull() | (F.col("score") < 0)), False),
    ]


def product_checks(within: Column | None = None) -> list[Check]:
    n = _scoped(within)
    return [
        Check("PK_NULL", n(F.col("product_id").isNull()), True),
        Check("PK_DUPLICATE", _surplus("product_id", within=within), True),
        Check("INVALID_CATEGORY", n(_not_in("category", VALID_CATEGORIES)), False),
    ]


def order_checks(within: Column | None = None) -> list[Check]:
    """Checks of repaired order lines. Ratios are tested by cross-multiplying, which
    is exact; a zero divisor or a NULL operand does not fail the comparison."""
    g, q, p = F.col("gross_sales"), F.col("quantity"), F.col("unit_price")
    net, profit = F.col("net_sales"), F.col("profit")
    gross_bad = g.isNull() | (g <= 0) | F.coalesce(g != q * p, F.lit(False))
    qty_bad = q.isNull() | (q <= 0) | F.coalesce((p != 0) & (q * p != g), F.lit(False))
    price_bad = p.isNull() | (p <= 0) | F.coalesce((q != 0) & (p * q != g), F.lit(False))
    n = _scoped(within)
    return [
        Check("UNQ_ORDER_ID_PRODUCT_ID", None, True, unique=("order_id", "product_id")),
        Check("ORDER_ID_NULL", n(F.col("order_id").isNull()), True),
        Check("CUSTOMER_ID_NULL", n(F.col("customer_id").isNull()), True),
        Check("PRODUCT_ID_NULL", n(F.col("product_id").isNull()), True),
        Check("INVALID_GROSS_SALES", n(gross_bad), False),
        Check("INVALID_QUANTITY", n(qty_bad), False),
        Check("INVALID_UNIT_PRICE", n(price_bad), False),
        Check("INVALID_PROFIT", n(F.coalesce(profit >= net, F.lit(False))), False),
    ]


SUITES = {"customers": customer_checks, "products": product_checks, "orders": order_checks}


def dq_counts(
    delta: DataFrame, checks: Sequence[Check], extra: dict[str, Column] | None = None, within: Column | None = None
) -> dict:
    """Run every check (and any ``extra`` aggregates) in one aggregation, and one more for each
    check of combined columns; returns a dict with ``rows_checked`` (rows where ``within`` holds,
    all rows when None) and one entry per check."""
    checked = F.count(F.lit(1)) if within is None else count_if(within)
    aggs = [checked.alias("rows_checked")]
    aggs += [c.failed.alias(c.name) for c in checks if c.failed is not None]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    row = delta.agg(*aggs).collect()[0].asDict()
    counts = {k: (0 if v is None else int(v)) for k, v in row.items()}
    scoped = delta if within is None else delta.where(within)
    return counts | {c.name: surplus_copies(scoped, c.unique) if counts["rows_checked"] else 0 for c in checks if c.unique}


def dq_report_rows(counts: dict, checks: Sequence[Check], table: str, layer: str = "silver") -> list[dict]:
    """One report row per check: layer, table, name, rows checked and failed, status."""
    rows = []
    for c in checks:
        failed = counts[c.name]
        rows.append(
            {
                "dq_layer_name": layer,
                "dq_table_name": table,
                "dq_check_name": c.name,
                "rows_checked": counts["rows_checked"],
                "rows_failed": failed,
                "dq_status": "FAILED" if failed > 0 else "PASSED",
                "critical": c.critical,
            }
        )
    return rows


def dq_gate(report: Sequence[dict]) -> list[str]:
    """Names of critical checks that failed; an empty list lets the delta load."""
    return [r["dq_check_name"] for r in report if r["critical"] and r["rows_failed"] > 0]


def _row_predicates(table: str) -> dict[str, Column]:
    """Per-row form of the checks that test one row at a time."""
    if table == "customers":
        return {
            "PK_NULL": F.col("customer_id").isNull(),
            "INVALID_COUNTRY": _not_in("country", VALID_COUNTRIES),
            "INVALID_SCORE": F.col("score").isNull() | (F.col("score") < 0),
        }
    if table == "products":
        return {"PK_NULL": F.col("product_id").isNull(), "INVALID_CATEGORY": _not_in("category", VALID_CATEGORIES)}
    g, q, p = F.col("gross_sales"), F.col("quantity"), F.col("unit_price")
    return {
        "ORDER_ID_NULL": F.col("order_id").isNull(),
        "CUSTOMER_ID_NULL": F.col("customer_id").isNull(),
        "PRODUCT_ID_NULL": F.col("product_id").isNull(),
        "INVALID_GROSS_SALES": g.isNull() | (g <= 0) | F.coalesce(g != q * p, F.lit(False)),
        "INVALID_QUANTITY": q.isNull() | (q <= 0) | F.coalesce((p != 0) & (q * p != g), F.lit(False)),
        "INVALID_UNIT_PRICE": p.isNull() | (p <= 0) | F.coalesce((q != 0) & (p * q != g), F.lit(False)),
        "INVALID_PROFIT": F.coalesce(F.col("profit") >= F.col("net_sales"), F.lit(False)),
    }


DUPLICATE_CHECKS = {
    "customers": ("PK_DUPLICATE", ["customer_id"]),
    "products": ("PK_DUPLICATE", ["product_id"]),
    "orders": ("UNQ_ORDER_ID_PRODUCT_ID", ["order_id", "product_id"]),
}


def failing_checks(delta: DataFrame, table: str, columns: list[str], repeated_in_source: DataFrame | None = None) -> DataFrame:
    """Each delta row with the names of the checks it fails (``failed_checks``) and its
    values as JSON text (``row_values``).

    Copies of a key are counted with an aggregate joined back on the key (adaptive
    execution splits a hot key); ``repeated_in_source`` (ids repeated anywhere in the
    delivery) adds ``REPEATED_IN_DELIVERY``."""
    dup_name, keys = DUPLICATE_CHECKS[table]
    copies = delta.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    cond = [delta[k].eqNullSafe(copies[k]) for k in keys]
    joined = delta.join(copies, cond, "left").select(delta["*"], "_copies")
    single = len(keys) == 1
    dup = (F.col(keys[0]).isNotNull() if single else F.lit(True)) & (F.col("_copies") > 1)
    flags = [F.when(pred, F.lit(name)) for name, pred in _row_predicates(table).items()]
    flags.append(F.when(dup, F.lit(dup_name)))
    if repeated_in_source is not None:
        key = keys[0]
        repeated = repeated_in_source.select(key, F.lit(True).alias("_repeated"))
        joined = joined.join(repeated, key, "left")
        flags.append(F.when(F.coalesce(F.col("_repeated"), F.lit(False)), F.lit("REPEATED_IN_DELIVERY")))
    failed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    values = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return joined.select(values.alias("row_values"), failed.alias("failed_checks"))
