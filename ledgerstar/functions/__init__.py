"""Reusable Column expressions. All are built-in Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from ledgerstar.functions.hashing import row_fingerprint
from ledgerstar.functions.parse import parse_amount, parse_dmy_date
from ledgerstar.functions.rounding import r2, ratio, round_half_away, truncated_div
from ledgerstar.functions.text import canonical_country, trimmed

__all__ = [
    "canonical_country",
    "parse_amount",
    "parse_dmy_date",
    "r2",
    "ratio",
    "round_half_away",
    "row_fingerprint",
    "trimmed",
    "truncated_div",
]
