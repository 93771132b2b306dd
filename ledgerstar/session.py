"""Spark settings the warehouse jobs are planned for.

The jobs rely on adaptive query execution: joins against dimensions turn into
broadcasts only when the runtime size of the smaller side is under the threshold,
skewed join partitions (one customer holds about a tenth of all order lines) are
split, and the many shuffle partitions sized for the largest stage are coalesced
for the small ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for a large cluster: partitions of about 256 MB everywhere.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Tables bucketed by order id serve joins on the order id and further columns.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.compression.codec": "zstd",
}


def builder(app_name: str = "ledgerstar", conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with :data:`CLUSTER_CONF` (overridden by ``conf``)."""
    b = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_CONF, **(conf or {})}.items():
        b = b.config(key, value)
    return b
