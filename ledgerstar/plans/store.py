"""Warehouse storage: versioned Parquet tables published through an append-only load log.

Every write goes to a new directory that no reader knows about yet. A table becomes
visible only when the step that wrote it appends its record to the step log, so a
reader never sees a half-written table, and a load stopped at any point (even inside
a write) leaves the warehouse exactly as the last committed step left it.

* ``replace`` tables (bronze, silver customers and products, the dimensions) point to
  the directory of their latest committed version;
* ``append`` tables (silver orders, the fact) are the union of their committed
  segments, so an append never rewrites earlier data. Large segments are written in
  buckets of the order id; matching a delivery against them then shuffles only the delivery.

The logs themselves are small Parquet tables, one folder per record batch (so
concurrent appends never share a commit directory). They hold metadata only, never
data rows, so reading them to the driver is bounded by the number of steps run.

A warehouse has one writing process at a time; within it, independent loads may run
concurrently from several threads (log appends and sequence numbers are locked).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstar import schemas
from ledgerstar.functions.hashing import row_fingerprint

TERMINAL = ("SUCCESSFUL", "NO_OPERATION", "FAILED", "SKIPPED")

TABLE_SCHEMAS: dict[str, StructType] = {
    "bronze.customers": schemas.CUSTOMERS_RAW,
    "bronze.products": schemas.PRODUCTS_RAW,
    "bronze.orders": schemas.ORDERS_RAW,
    "silver.customers": schemas.SILVER_CUSTOMERS,
    "silver.products": schemas.SILVER_PRODUCTS,
    "silver.orders": schemas.SILVER_ORDERS,
    "gold.dim_customers": schemas.DIM_CUSTOMERS,
    "gold.dim_products": schemas.DIM_PRODUCTS,
    "gold.fact_orders": schemas.FACT_ORDERS,
}

LOG_SCHEMAS = {
    "step_run": schemas.STEP_LOG,
    "job_run": schemas.JOB_LOG,
    "step_error": schemas.ERROR_LOG,
    "data_quality": schemas.DQ_LOG,
}


# From this size on, a segment is written in buckets of the order id, with so many rows in each
# bucket of the first one. Smaller segments would end up in many tiny files.
BUCKETED_ROWS, ROWS_PER_BUCKET, MOST_BUCKETS = 5_000_000, 1_000_000, 8_192
BUCKET_KEY = "order_id"
APPENDED = ("silver.orders", "gold.fact_orders")
# The columns that an order line's hash is made of. The hash would be more than half of a stored line,
# so it is left out there and computed when it is read.
ORDER_HASHED = ["order_id", "customer_id", "product_id", "quantity"]
# Row hashes are half of a silver table as text; this codec halves them, the default leaves them.
CODEC = "zstd"


def shared_root(spark: SparkSession, name: str) -> str:
    """A folder for warehouse ``name`` under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``). Raises when the session names none."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit warehouse root")
    return base.rstrip("/") + "/ledgerstar/" + name


def now() -> _dt.datetime:
    """Wall-clock time without zone, at whole microseconds (the log's timestamp type)."""
    return _dt.datetime.now().replace(tzinfo=None)


def _with_hash(rows: DataFrame, table: str) -> DataFrame:
    """Stored ``rows`` with the hash of each order line; a stored hash is kept."""
    if table != "silver.orders":
        return rows
    return rows.withColumn("dwh_row_hash", F.coalesce("dwh_row_hash", row_fingerprint(ORDER_HASHED, upper=False)))


class Warehouse:
    """The tables and logs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._logs: dict[str, list[dict]] = {}
        self._lock = threading.RLock()
        self._next_seq: int | None = None

    # ------------------------------------------------------------------ logs
    def log(self, name: str) -> list[dict]:
        """All records of log ``name`` (cached after the first read; this process is the
        only writer)."""
        with self._lock:
            return self._load_log(name)

    def _load_log(self, name: str) -> list[dict]:
        if name not in self._logs:
            self._logs[name] = [r.asDict() for r in self.log_frame(name).collect()]
            if name == "step_run":
                self._logs[name].sort(key=lambda r: r["seq"])
        return self._logs[name]

    def log_frame(self, name: str) -> DataFrame:
        """Log ``name`` as a DataFrame read from storage. It is empty when nothing was logged;
        a log that exists but can't be read is an error, never an empty log."""
        reader = self.spark.read.schema(LOG_SCHEMAS[name]).option("recursiveFileLookup", "true")
        try:
            return reader.parquet(self._path("_logs", name))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMAS[name])

    def append_log(self, name: str, rows: list[dict]) -> None:
        """Append records durably; they are visible once the write commits."""
        if not rows:
            return
        schema = LOG_SCHEMAS[name]
        cached = self.log(name)  # load the cache before the write adds to storage
        full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
        df = self.spark.createDataFrame(full, schema)
        batch = self._path("_logs", name, f"batch-{uuid.uuid4().hex}")
        df.coalesce(1).write.mode("errorifexists").parquet(batch)
        with self._lock:
            cached.extend(full)

    def committed_steps(self) -> list[dict]:
        """Committed step records in sequence order."""
        with self._lock:
            steps = [r for r in self.log("step_run") if r["step_status"] in TERMINAL]
        return sorted(steps, key=lambda r: r["seq"])

    def next_seq(self) -> int:
        """Reserve the next step sequence number."""
        with self._lock:
            if self._next_seq is None:
                steps = self.log("step_run")
                self._next_seq = max((r["seq"] for r in steps), default=0) + 1
            seq = self._next_seq
            self._next_seq += 1
            return seq

    # ---------------------------------------------------------------- tables
    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def new_location(self, table: str) -> str:
        """A fresh, unpublished directory for a version or segment of ``table``."""
        layer, name = table.split(".")
        return self._path(layer, name, f"part-{uuid.uuid4().hex}")

    def table_locations(self, table: str, upto_seq: int | None = None) -> list[str]:
        """Directories that make up ``table`` as of the last committed step (or as of
        step ``upto_seq``)."""
        paths: list[str] = []
        for rec in self.committed_steps():
            if upto_seq is not None and rec["seq"] > upto_seq:
                break
            if rec["table_path"] and f"{rec['ingest_layer']}.{rec['ingest_table']}" == table:
                if rec["write_mode"] == "replace":
                    paths = [rec["table_path"]]
                elif rec["write_mode"] == "append":
                    paths.append(rec["table_path"])
        return paths

    def table_rows(self, table: str) -> int:
        """Row count of ``table`` after its last committed write, from the log (no scan)."""
        rows = 0
        for rec in self.committed_steps():
            if rec["table_path"] and f"{rec['ingest_layer']}.{rec['ingest_table']}" == table:
                rows = rec["table_rows"] or 0
        return rows

    def read(self, table: str, locations: list[str] | None = None) -> DataFrame:
        """Committed content of ``table`` (an empty DataFrame before its first load)."""
        schema = TABLE_SCHEMAS[table]
        paths = self.table_locations(table) if locations is None else locations
        if not paths:
            return self.spark.createDataFrame([], schema)
        return _with_hash(self.spark.read.schema(schema).parquet(*paths), table)

    def _buckets(self, location: str) -> int | None:
        """Number of buckets of a segment, which its folder's name ends with; None without."""
        found = re.search(r"-buckets-(\d+)$", location)
        return int(found[1]) if found else None

    def buckets_for(self, rows: int) -> int | None:
        """Number of buckets for a new segment of ``rows`` rows; None when it is too small for them.
        All append tables share one number, so that rows placed for one stay in place for the next."""
        if rows < BUCKETED_ROWS:
            return None
        # Else a join on the order id and further columns would shuffle the buckets again.
        self.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        locations = [x for table in APPENDED for x in self.table_locations(table)]
        held = [n for n in map(self._buckets, locations) if n]
        return held[-1] if held else min(MOST_BUCKETS, max(2, rows // ROWS_PER_BUCKET))

    def write_segment(
        self, df: DataFrame, table: str, rows: int, added: dict[str, Column] | None = None, buckets: int | None = None
    ) -> str:
        """Write an unpublished segment of about ``rows`` rows of an append table; its location.
        Columns ``added`` are computed where the rows are written, so they are never shuffled.
        Rows that already lie in ``buckets`` partitions of the order id are not moved."""
        location, columns = self.new_location(table), TABLE_SCHEMAS[table].fieldNames()
        df = df.select(*(c for c in columns if c not in (added or {})))
        if rows < BUCKETED_ROWS:
            self.write(df.withColumns(added or {}).select(*columns), location)
            return location
        buckets = buckets or self.buckets_for(rows)
        location += f"-buckets-{buckets}"
        name = "segment_" + uuid.uuid4().hex  # Spark writes buckets only through a table
        placed = df.repartition(buckets, BUCKET_KEY).withColumns(added or {}).select(*columns)
        writer = placed.write.bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY).option("compression", CODEC)
        writer.format("parquet").option("path", location).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")  # only its name: the files stay
        return location

    def history(self, table: str, locations: list[str] | None = None) -> list[DataFrame]:
        """The committed rows of an append table (or those at ``locations``) for matching by order:
        all bucketed segments as one table, which needs no shuffle, and the other segments. None
        before the first load, so that nothing is shuffled to be matched with no rows."""
        parts: dict[int | None, list[str]] = {None: []}
        for location in self.table_locations(table) if locations is None else locations:
            parts.setdefault(self._buckets(location), []).append(location)
        plain = parts.pop(None)
        return [self._bucketed(table, n, locations) for n, locations in parts.items()] + ([self.read(table, plain)] if plain else [])

    def _bucketed(self, table: str, buckets: int, locations: list[str]) -> DataFrame:
        """Segments as the partitions of a table in the session's catalog, which tells Spark how
        they are bucketed. The load log stays the only record of what is committed."""
        # Else a join on the order id and further columns would shuffle the buckets again.
        self.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        name = "history_" + hashlib.sha256(f"{self.root}|{table}|{buckets}|{'|'.join(locations)}".encode()).hexdigest()[:32]
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[table])
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}, _segment INT) USING parquet PARTITIONED BY (_segment) "
                f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {buckets} BUCKETS LOCATION '{self._path('_history')}'"
            )
            added = " ".join(f"PARTITION (_segment={i}) LOCATION '{x}'" for i, x in enumerate(locations))
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
        return _with_hash(self.spark.table(name).drop("_segment"), table)

    def write(self, df: DataFrame, location: str) -> None:
        """Write ``df`` to an unpublished location; never overwrites."""
        df.write.mode("errorifexists").parquet(location, compression=CODEC)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result to storage and read it back.

        This cuts the lineage: later actions (counts, checks, the merge) read the
        staged files instead of recomputing the joins, and a lost executor only
        loses cached blocks, never the staged data."""
        location = self._path("_stage", f"{name}-{uuid.uuid4().hex}")
        self.write(df, location)
        return self.spark.read.schema(df.schema).parquet(location)
