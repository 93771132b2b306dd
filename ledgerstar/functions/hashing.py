"""Row fingerprints for change detection."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str], upper: bool = True, sep: str = "|") -> Column:
    """Lowercase hex SHA-256 of the columns' text joined by ``sep``.

    Each value is rendered as text (upper-cased when ``upper``), NULL as the empty
    string, so case-only edits and NULL-to-empty changes do not count as changes.
    The separator is not escaped: moving it between adjacent fields is not seen."""
    parts = []
    for name in columns:
        text = F.col(name).cast("string")
        if upper:
            text = F.upper(text)
        parts.append(F.coalesce(text, F.lit("")))
    return F.sha2(F.concat_ws(sep, *parts), 256)
