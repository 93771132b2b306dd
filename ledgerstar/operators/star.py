"""Star-schema maintenance: change detection against dimensions, fact key
resolution and the constraint audit that guards every gold write."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.quality import surplus_copies
from ledgerstar.schemas import FACT_ORDERS, GOLD_MONEY

DIM_ATTRIBUTES = {
    "dim_customers": ("customer_id", "customer_key", ["first_name", "last_name", "postal_code", "city", "country", "score"]),
    "dim_products": ("product_id", "product_key", ["product_name", "category", "sub_category"]),
}


def _comparable(c: Column, is_text: bool) -> Column:
    """Text compares case-insensitively with NULL as ''; numbers with NULL as -1."""
    return F.upper(F.coalesce(c, F.lit(""))) if is_text else F.coalesce(c.cast("long"), F.lit(-1))


def dimension_changes(silver: DataFrame, dim: DataFrame, dim_name: str) -> DataFrame:
    """Silver members that are new to the dimension or differ in any attribute.

    Output: the silver columns of the member plus ``_existing_key`` (NULL for a new
    member). Both inputs hold one row per natural id, so the left join never fans out."""
    id_col, key_col, attrs = DIM_ATTRIBUTES[dim_name]
    types = dict(silver.dtypes)
    current = dim.select(id_col, F.col(key_col).alias("_existing_key"), *[F.col(a).alias(f"_d_{a}") for a in attrs])
    joined = silver.select(id_col, *attrs).join(current, id_col, "left")
    differs = [
        _comparable(F.col(a), types[a] == "string") != _comparable(F.col(f"_d_{a}"), types[a] == "string")
        for a in attrs
    ]
    changed = F.col("_existing_key").isNull() | reduce(lambda x, y: x | y, differs)
    return joined.where(changed).select(id_col, *attrs, "_existing_key")


def customer_keys_by_order(orders: DataFrame, dim_customers: DataFrame, partitions: int) -> DataFrame:
    """``customer_key`` of each order and customer, placed in ``partitions`` by the order id. Against
    a large dimension only these pairs are shuffled, not whole order lines."""
    buyers = orders.select("order_id", "customer_id").distinct()
    keyed = buyers.join(dim_customers.select("customer_id", "customer_key"), "customer_id")
    return keyed.repartition(partitions, "order_id")


def resolve_fact_keys(orders: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Swap natural ids for surrogate keys (NULL when the id is unknown) and narrow
    money to gold's 2 places (half away from zero). Customers may be the dimension or its keys by
    order, from :func:`customer_keys_by_order`."""
    by = [c for c in ("order_id", "customer_id") if c in dim_customers.columns]
    customers = dim_customers.select(*by, "customer_key")
    products = dim_products.select("product_id", "product_key")
    resolved = orders.join(customers, by, "left").join(products, "product_id", "left")
    money = {"gross_sales", "net_sales", "discount", "profit", "unit_price"}
    return resolved.select(
        *[F.col(c).cast(GOLD_MONEY).alias(c) if c in money else F.col(c) for c in FACT_ORDERS.fieldNames()]
    )


# Constraints of the gold tables: (table, column, constraint type, parameter).
# UNIQUE on a comma-joined name means the combination of those columns.
CONSTRAINTS: list[tuple[str, str, str, int | str | None]] = [
    ("dim_customers", "customer_key", "NOT_NULL", None),
    ("dim_customers", "customer_id", "NOT_NULL", None),
    ("dim_customers", "first_name", "NOT_NULL", None),
    ("dim_customers", "last_name", "NOT_NULL", None),
    ("dim_customers", "first_name", "MAX_LENGTH", 50),
    ("dim_customers", "last_name", "MAX_LENGTH", 50),
    ("dim_customers", "city", "MAX_LENGTH", 50),
    ("dim_customers", "country", "MAX_LENGTH", 50),
    ("dim_customers", "customer_key", "UNIQUE", None),
    ("dim_customers", "customer_id", "UNIQUE", None),
    ("dim_products", "product_key", "NOT_NULL", None),
    ("dim_products", "product_id", "NOT_NULL", None),
    ("dim_products", "product_name", "NOT_NULL", None),
    ("dim_products", "category", "NOT_NULL", None),
    ("dim_products", "sub_category", "NOT_NULL", None),
    ("dim_products", "product_name", "MAX_LENGTH", 200),
    ("dim_products", "category", "MAX_LENGTH", 50),
    ("dim_products", "sub_category", "MAX_LENGTH", 50),
    ("dim_products", "product_key", "UNIQUE", None),
    ("dim_products", "product_id", "UNIQUE", None),
    *[
        ("fact_orders", c, "NOT_NULL", None)
        for c in [
            "order_id",
            "customer_key",
            "product_key",
            "order_date",
            "gross_sales",
            "net_sales",
            "quantity",
            "discount",
            "profit",
            "unit_price",
        ]
    ],
    ("fact_orders", "order_id,product_key", "UNIQUE", None),
    ("fact_orders", "customer_key", "FOREIGN_KEY", "dim_customers"),
    ("fact_orders", "product_key", "FOREIGN_KEY", "dim_products"),
]


def _violation_count(column: str, ctype: str, param) -> Column:
    if ctype == "NOT_NULL":
        return F.sum(F.when(F.col(column).isNull(), 1).otherwise(0))
    if ctype == "MAX_LENGTH":
        return F.sum(F.when(F.length(F.col(column)) > param, 1).otherwise(0))
    if ctype == "UNIQUE":
        cols = column.split(",")
        if len(cols) == 1:
            return F.count(cols[0]) - F.count_distinct(cols[0])
        complete = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in cols])
        present = F.when(complete, F.struct(*cols))
        return F.count(present) - F.count_distinct(present)
    raise ValueError(ctype)


def table_violations(df: DataFrame, table: str, kinds: Sequence[str] = ("NOT_NULL", "MAX_LENGTH", "UNIQUE")) -> DataFrame:
    """Single-table constraints of ``table`` over ``df`` in one aggregate, one row per
    constraint: (table_name, column_name, constraint_type, rows_violating, _ord)."""
    rules = [(i, c) for i, c in enumerate(CONSTRAINTS) if c[0] == table and c[2] in kinds]
    if not rules:
        return None
    aggs = [_violation_count(col, ctype, p).cast("long").alias(f"v{i}") for i, (_, col, ctype, p) in rules]
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.lit(ctype).alias("constraint_type"),
                    F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("long").alias("rows_violating"),
                    F.lit(i).alias("_ord"),
                )
                for i, (_, col, ctype, _p) in rules
            ]
        )
    )
    return wide.select(stack.alias("r")).select("r.*")


def violation_counts(
    df: DataFrame, table: str, skip: Sequence[str] = (), extra: dict[str, Column] | None = None
) -> tuple[dict, list[tuple[str, str, int]]]:
    """Rows of ``df`` and its single-table constraint violations.

    Returns ({"rows": n, **extra}, [(column, constraint type, count) with count > 0]).
    Constraints on ``skip`` columns are left out (their values are assigned later and
    hold by construction)."""
    rules = [
        (i, col, ctype, p)
        for i, (t, col, ctype, p) in enumerate(CONSTRAINTS)
        if t == table and ctype in ("NOT_NULL", "MAX_LENGTH", "UNIQUE") and col not in skip
    ]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    # Combined columns are compared apart from the rest, see surplus_copies.
    pairs = {f"v{i}": col.split(",") for i, col, ctype, _p in rules if ctype == "UNIQUE" and "," in col}
    aggs += [_violation_count(col, ctype, p).cast("long").alias(f"v{i}") for i, col, ctype, p in rules if f"v{i}" not in pairs]
    row = df.agg(*aggs).collect()[0].asDict()
    row |= {v: surplus_copies(df.dropna(subset=cols), cols) for v, cols in pairs.items()}
    stats = {k: (row[k] or 0) for k in ["rows", *(extra or {})]}
    broken = [(col, ctype, row[f"v{i}"]) for i, col, ctype, _p in rules if row[f"v{i}"]]
    return stats, broken


def foreign_key_violations(fact: DataFrame, dims: dict[str, DataFrame]) -> list[DataFrame]:
    """Non-NULL fact keys with no dimension row, one single-row DataFrame per key."""
    out = []
    for i, (table, col, ctype, parent) in enumerate(CONSTRAINTS):
        if ctype != "FOREIGN_KEY":
            continue
        # One row per key before the join, so a hot key costs no more than another.
        keys = fact.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
        orphans = keys.join(dims[parent].select(col), col, "left_anti")
        out.append(
            orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_violating")).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(ctype).alias("constraint_type"),
                "rows_violating",
                F.lit(i).alias("_ord"),
            )
        )
    return out


def constraint_audit(dim_customers: DataFrame, dim_products: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Every gold constraint with its number of violating rows (zero included)."""
    parts = [
        table_violations(dim_customers, "dim_customers"),
        table_violations(dim_products, "dim_products"),
        table_violations(fact_orders, "fact_orders"),
        *foreign_key_violations(fact_orders, {"dim_customers": dim_customers, "dim_products": dim_products}),
    ]
    audit = reduce(DataFrame.unionByName, [p for p in parts if p is not None])
    return audit.orderBy("_ord").drop("_ord")
