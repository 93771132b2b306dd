"""Text cleansing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(col: str | Column) -> Column:
    """Leading and trailing spaces removed; inner spaces, case and accents kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def canonical_country(col: str | Column) -> Column:
    """Trimmed country, with every spelling of ``USA`` (any case) as ``United States``."""
    t = trimmed(col)
    return F.when(F.upper(t) == F.lit("USA"), F.lit("United States")).otherwise(t)
