"""Fail-fast parsing of the text dates and amounts of order extracts.

A value that cannot be read stops the job through ``raise_error`` inside the same
projection, so validation costs no extra pass over the data and a bad file never
loads half-way.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Day/month/year with one- or two-digit day and month and a four-digit year.
_DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A plain signed decimal after the decimal comma became a point: no exponent,
# no thousands separator.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_dmy_date(col: str, label: str | None = None) -> Column:
    """Parse ``d/m/yyyy`` text (``-`` and ``.`` also accepted as separators, blanks
    trimmed) to a date. NULL stays NULL; anything else that is not a real calendar
    date fails the job."""
    raw = F.col(col)
    text = F.translate(F.trim(raw), "-.", "//")
    # Each value is parsed once; only a value that did not parse reaches raise_error.
    parsed = F.when(text.rlike(_DMY_SHAPE), F.try_to_date(text, "d/M/yyyy"))
    bad = F.raise_error(F.concat(F.lit(f"unparseable date in {label or col}: '"), raw, F.lit("'")))
    return F.when(raw.isNotNull(), F.coalesce(parsed, bad.cast("date")))


def parse_amount(col: str, dtype: DecimalType, label: str | None = None) -> Column:
    """Parse a decimal-comma amount (``1234,50``) to ``dtype``, rounding half away
    from zero. NULL stays NULL; any other text (``1.234,50``, ``1e5``) fails the job."""
    raw = F.col(col)
    text = F.translate(F.trim(raw), ",", ".")
    parsed = F.when(text.rlike(_PLAIN_DECIMAL), text.cast(dtype))
    bad = F.raise_error(F.concat(F.lit(f"unparseable amount in {label or col}: '"), raw, F.lit("'")))
    return F.when(raw.isNotNull(), F.coalesce(parsed, bad.cast(dtype)))
