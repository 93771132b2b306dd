"""Raw text lines of ``;``-delimited extract files, parsed by position.

The input is one row per physical line: (feed, file_name, line_no, line). Line 1 of
a file is its header and is skipped whatever it holds; a trailing carriage return
belongs to the line break; empty lines are skipped. Quotes are ordinary characters
and an empty field is NULL. Parsing is a projection plus one aggregate per file, so
files of any number and size spread across the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.schemas import RAW_SCHEMAS

_INTEGER = r"^[+-]?[0-9]+$"


def _field(parts: Column, i: int) -> Column:
    value = F.get(parts, i)
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def parse_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Data lines of ``feed`` split into its typed fields, with ``_valid`` telling
    whether the line has the right field count and readable integers."""
    schema = RAW_SCHEMAS[feed]
    text = F.regexp_replace(F.col("line"), "\r$", "")
    data = lines.where((F.col("feed") == feed) & (F.col("line_no") > 1)).select(
        "file_name", F.col("line_no").cast("long").alias("line_no"), text.alias("_text")
    )
    data = data.where(F.col("_text") != "").withColumn("_parts", F.split(F.col("_text"), ";", -1))
    typed, checks = [], [F.size("_parts") == len(schema.fields)]
    for i, f in enumerate(schema.fields):
        raw = _field(F.col("_parts"), i)
        if f.dataType.typeName() in ("long", "integer"):
            value = raw.try_cast(f.dataType)
            checks.append(raw.isNull() | (raw.rlike(_INTEGER) & value.isNotNull()))
            typed.append(value.alias(f.name))
        else:
            typed.append(raw.alias(f.name))
    valid = reduce(lambda a, b: a & b, checks)
    return data.select("file_name", "line_no", *typed, F.coalesce(valid, F.lit(False)).alias("_valid"))


def file_status(lines: DataFrame, parsed: DataFrame, feed: str) -> DataFrame:
    """One row per file of ``feed``: data lines, malformed lines and whether it loads."""
    files = lines.where(F.col("feed") == feed).select("file_name").distinct()
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(~F.col("_valid")).alias("bad_lines")
    )
    return (
        files.join(counts, "file_name", "left")
        .select(
            "file_name",
            F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long").alias("bad_lines"),
        )
        .withColumn("well_formed", F.col("bad_lines") == 0)
    )


def well_formed_rows(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of every well-formed file of ``feed``; a file with any malformed
    line contributes none."""
    parsed = parse_feed_lines(lines, feed)
    bad = parsed.where(~F.col("_valid")).select("file_name").distinct()
    return parsed.join(bad, "file_name", "left_anti").drop("_valid")
