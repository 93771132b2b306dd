"""Bronze ingestion of extract files: one full load per file.

All files of a feed are parsed in one distributed job. The new version of the bronze
table holds the rows of the well-formed files and, for a malformed one, those of its
last good load; a file that is no longer delivered leaves the table. It is written to a
fresh folder, counted after the write, and published by the FULL load steps of its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerstar.plans.store import Warehouse, now
from ledgerstar.schemas import RAW_SCHEMAS
from ledgerstar.sources.feeds import file_status, parse_feed_lines


def ingest_feed(spark: SparkSession, lines: DataFrame, feed: str, wh: Warehouse) -> DataFrame:
    """Replace ``bronze.<feed>`` with the ``feed`` files of ``lines``; returns the loaded rows
    (file_name, line_no and the typed fields) of the well-formed files. If none is well-formed,
    the table stays as it was."""
    started = now()
    parsed = wh.stage(parse_feed_lines(lines, feed), f"feed_{feed}_lines")
    status = file_status(lines, parsed, feed)
    good, bad = status.where("well_formed").select("file_name"), status.where("not well_formed").select("file_name")
    held = feed_table(spark, wh, feed)
    rows = parsed.join(good, "file_name", "left_semi").select(*held.columns)
    location = wh.new_location(f"bronze.{feed}")
    wh.write(rows.union(held.join(bad, "file_name", "left_semi").select(*held.columns)), location)
    table = spark.read.schema(held.schema).parquet(location)
    written = {r["file_name"]: r["n"] for r in table.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    files = status.collect()  # one row per file: metadata, not data
    ended = now()
    steps, errors = [], []
    for f in sorted(files, key=lambda r: r["file_name"]):
        ok = f["well_formed"]
        step_run_id = f"ingest-{feed}-{uuid.uuid4().hex[:12]}"
        n = written.get(f["file_name"], 0) if ok else 0
        steps.append(
            dict(
                step_run_id=step_run_id,
                seq=wh.next_seq(),
                run_key=f"ingest-{feed}",
                step_name=f"ingest_{feed}_file",
                load_type="FULL",
                ingest_layer="bronze",
                ingest_table=feed,
                start_time=started,
                end_time=ended,
                step_duration_seconds=int((ended - started).total_seconds()),
                step_status="SUCCESSFUL" if ok else "FAILED",
                source_path=f["file_name"],
                table_path=location if ok else None,
                write_mode="replace" if ok else None,
                table_rows=sum(written.values()) if ok else None,
                rows_updated=0,
                rows_inserted=n,
                rows_loaded=n,
            )
        )
        if not ok:
            errors.append(
                dict(
                    step_run_id=step_run_id,
                    error_timestamp=ended,
                    step_status="FAILED",
                    err_procedure=f"ingest_{feed}_file",
                    err_class="MalformedFile",
                    err_message=f"{f['file_name']}: {f['bad_lines']} malformed line(s); nothing loaded",
                )
            )
    wh.append_log("step_error", errors)
    wh.append_log("step_run", steps)
    return table.join(good, "file_name", "left_semi").orderBy("file_name", "line_no")


def feed_table(spark: SparkSession, wh: Warehouse, feed: str) -> DataFrame:
    """The bronze table of ``feed`` with the file and line of each row."""
    schema = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()), *RAW_SCHEMAS[feed].fields])
    locations = wh.table_locations(f"bronze.{feed}")
    return spark.read.schema(schema).parquet(*locations) if locations else spark.createDataFrame([], schema)
