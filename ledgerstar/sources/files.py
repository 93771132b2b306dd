"""Extract files on disk, read into the (feed, file_name, line_no, line) layout that
:mod:`ledgerstar.sources.feeds` parses.

A folder of extracts has one folder per delivery, ``delivery=1``, ``delivery=2`` and so on; each
holds files whose names begin with their feed: ``customers``, ``products`` or ``orders``. A line
break is ``\\n``; a carriage return before it stays on the line and the parser drops it.

Large files are read by many tasks. A task knows where its split of a file begins but not how many
lines come before it, so the lines of each split are counted first and then numbered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.schemas import RAW_SCHEMAS

SPLIT = ["file_path", "split_start"]


def read_split_lines(spark: SparkSession, paths: str | list[str], feed: str) -> DataFrame:
    """Lines of the ``feed`` files under ``paths`` (files or folders) with the split of the file
    that each is from. Folders named ``delivery=N`` add the column ``delivery``; Spark lists all
    files but opens only those of the feed and of the deliveries asked for."""
    lines = spark.read.text(paths, lineSep="\n")
    found = lines.where(F.col("_metadata.file_name").startswith(feed)).withColumnRenamed("value", "line")
    return found.select(
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        *found.columns,
    )


def number_lines(lines: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Lines of :func:`read_split_lines` with their 1-based ``line_no`` in the file.

    ``stage`` writes a DataFrame to durable storage and reads it back, so that the files are read
    once and a file that changes meanwhile can't give two different answers."""
    # The id holds the number of the task and the row's place in it, and a split is read in order.
    placed = stage(lines.withColumn("_row", F.monotonically_increasing_id()), "extract_lines")
    splits = placed.groupBy(*SPLIT).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")
    # One short row for each split of 128 MB or so.
    numbered = placed.join(F.broadcast(splits.select(*SPLIT, shift.alias("_shift"))), SPLIT)
    return numbered.withColumn("line_no", F.col("_row") + F.col("_shift")).drop("_row", "_shift", *SPLIT)


def read_extract_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Lines of every feed in a folder of deliveries."""
    return {feed: read_split_lines(spark, folder, feed) for feed in RAW_SCHEMAS}


def deliveries_in(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the deliveries in ``folder``, ascending, from the names of its folders. No file
    is opened."""
    files = spark.read.format("binaryFile").load(folder)
    return sorted(r["delivery"] for r in files.select("delivery").distinct().collect())
