"""Tables that an operator writes between its steps.

They live in a new folder per run under the session's shared checkpoint folder, so every
executor can read them and a lost executor never loses them. An expiry rule on that
folder clears old runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.plans.store import shared_root


class Workspace:
    """A fresh shared folder for the intermediate tables of one run of ``job``."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = shared_root(spark, f"llm/{job}-{uuid.uuid4().hex[:16]}")
        self._written = 0

    def path(self, name: str) -> str:
        self._written += 1
        return f"{self.root}/{self._written:03d}-{name}"

    def pin(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back: cuts its lineage and fixes its rows."""
        target = self.path(name)
        df.write.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
