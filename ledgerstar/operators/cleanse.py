"""Cleansing of raw extract rows (bronze -> silver shape).

All operators are narrow projections: no shuffle, one pass, built-in expressions.
Extra columns (such as ``delivery``) pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.parse import parse_amount, parse_dmy_date
from ledgerstar.functions.text import canonical_country, trimmed
from ledgerstar.schemas import PARSED_MONEY, SILVER_MONEY


def _replace(df: DataFrame, replacements: dict[str, Column]) -> DataFrame:
    return df.select(*[replacements[c].alias(c) if c in replacements else F.col(c) for c in df.columns])


def clean_customers(raw: DataFrame) -> DataFrame:
    """Trim first name, last name, city and country; spell every ``USA`` as
    ``United States``. One row out per row in; idempotent."""
    return _replace(
        raw,
        {
            "first_name": trimmed("first_name"),
            "last_name": trimmed("last_name"),
            "city": trimmed("city"),
            "country": canonical_country("country"),
        },
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Trim product name, category and sub-category; case and spelling are kept."""
    return _replace(
        raw,
        {
            "product_name": trimmed("product_name"),
            "category": trimmed("category"),
            "sub_category": trimmed("sub_category"),
        },
    )


def parse_orders(raw: DataFrame) -> DataFrame:
    """Type raw order lines: day/month/year dates and decimal-comma amounts at 2
    places (half away from zero). ``sales`` becomes ``gross_sales``. Any value that
    cannot be read fails the job."""
    typed = {
        "order_date": parse_dmy_date("order_date"),
        "shipping_date": parse_dmy_date("shipping_date"),
        "sales": parse_amount("sales", PARSED_MONEY),
        "discount": parse_amount("discount", PARSED_MONEY),
        "profit": parse_amount("profit", PARSED_MONEY),
        "unit_price": parse_amount("unit_price", PARSED_MONEY),
    }
    out = []
    for c in raw.columns:
        if c == "sales":
            out.append(typed[c].alias("gross_sales"))
        elif c in typed:
            out.append(typed[c].alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def _is_true(cond: Column) -> Column:
    """A comparison with NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def repaired_amounts(g: Column, q: Column, p: Column, discount: Column) -> dict[str, Column]:
    """Repair rules of parsed amounts; both read the unrepaired gross, quantity and price.

    * gross: ``abs(q * p)`` when gross is NULL, <= 0 or differs from ``q * p``, and the
      price is neither NULL nor 0; otherwise unchanged.
    * unit price: ``abs(g / q)`` at 3 places when the price is NULL or 0 (NULL when
      ``q`` is 0 or NULL); ``abs(p)`` when negative; otherwise unchanged.
    * net sales: ``(1 - discount) * repaired gross`` at 2 places.
    """
    extended = q * p
    needs_gross = (g.isNull() | _is_true(g <= 0) | _is_true(g != extended)) & _is_true(p != 0)
    gross = F.when(needs_gross, F.abs(extended)).otherwise(g).cast(SILVER_MONEY)
    per_unit = F.abs(F.try_divide(g, F.when(q != 0, q)))
    price = (
        F.when(p.isNull() | _is_true(p == 0), F.round(per_unit, 3))
        .when(_is_true(p < 0), F.abs(p))
        .otherwise(p)
        .cast(SILVER_MONEY)
    )
    net = F.round((F.lit(1) - discount) * gross, 2).cast(SILVER_MONEY)
    return {"gross_sales": gross, "unit_price": price, "net_sales": net}


def repair_order_amounts(parsed: DataFrame) -> DataFrame:
    """Apply :func:`repaired_amounts` to parsed order lines; every other column is kept
    and money columns widen to silver's 3 places. ``net_sales`` follows ``gross_sales``."""
    fixes = repaired_amounts(F.col("gross_sales"), F.col("quantity"), F.col("unit_price"), F.col("discount"))
    out = []
    for c in parsed.columns:
        if c in ("gross_sales", "unit_price"):
            out.append(fixes[c].alias(c))
            if c == "gross_sales":
                out.append(fixes["net_sales"].alias("net_sales"))
        elif c in ("discount", "profit"):
            out.append(F.col(c).cast(SILVER_MONEY).alias(c))
        else:
            out.append(F.col(c))
    return parsed.select(*out)
