"""Stable surrogate keys.

New members are numbered consecutively in ascending natural-id order above the
current maximum key. The numbering is distributed: ids are range-partitioned,
numbered within their partition, and each partition adds the (tiny, one row per
partition) prefix sum of the partitions before it. No single task ever sees all
new members.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# New members numbered per range partition; sized so a partition sorts in memory.
ROWS_PER_PARTITION = 2_000_000


def number_in_order(
    ids: DataFrame,
    id_col: str,
    n_rows: int,
    stage: Callable[[DataFrame, str], DataFrame],
    ordinal_col: str = "_ordinal",
) -> DataFrame:
    """Attach a 1-based ordinal in ascending ``id_col`` order to distinct ids.

    ``stage`` writes a DataFrame to durable storage and reads it back; it pins the
    range partitioning so the per-partition counts and the numbered rows come from
    the same partitioning even if a task is re-run."""
    partitions = max(1, -(-n_rows // ROWS_PER_PARTITION))
    ranged = ids.select(id_col).repartitionByRange(partitions, id_col)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    ranged = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(id_col)))
    pinned = stage(ranged, "ordinals")
    sizes = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the prefix sum is a window over a bounded input.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return pinned.join(F.broadcast(offsets), "_part").select(
        id_col, (F.col("_offset") + F.col("_pos")).cast("long").alias(ordinal_col)
    )
