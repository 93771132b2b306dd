import os
import random
import re
import tempfile

import pyarrow.parquet as pq

from ledgerstar.plans.ingest import feed_table, ingest_feed
from ledgerstar.plans.store import Warehouse
from ledgerstar.schemas import RAW_SCHEMAS
from ledgerstar.sources.feeds import well_formed_rows
from ledgerstar.sources.files import number_lines, read_split_lines

LINE_SCHEMA = "feed string, file_name string, line_no bigint, line string"


def _lines(spark, files):
    rows = [("products", name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_malformed_files_load_nothing(spark):
    # Made-up extract files, some deliberately malformed.
    files = {
        "good.csv": ["﻿product_id;product_name;category;sub_category\r", "1;Desk;Furniture;Tables\r", "2;;\"Tech\";\r", "\r", ""],
        "short.csv": ["header", "3;Chair;Furniture"],
        "long.csv": ["header", "4;Chair;Furniture;Chairs;extra"],
        "notnumber.csv": ["header", "5x;Lamp;Office Supplies;Lamps"],
        "overflow.csv": ["header", "99999999999999999999;Lamp;Office Supplies;Lamps"],
        "signed.csv": ["x;y", "+6; Pen ;Office Supplies;Pens", "-7;Ink;Office Supplies;Ink"],
    }
    rows = {(r["file_name"], r["line_no"]): r.asDict() for r in well_formed_rows(_lines(spark, files), "products").collect()}
    assert set(rows) == {("good.csv", 2), ("good.csv", 3), ("signed.csv", 2), ("signed.csv", 3)}
    assert rows[("good.csv", 3)]["product_name"] is None and rows[("good.csv", 3)]["category"] == '"Tech"'
    assert rows[("good.csv", 3)]["sub_category"] is None
    assert rows[("signed.csv", 2)]["product_id"] == 6 and rows[("signed.csv", 2)]["product_name"] == " Pen "


def _brute_force(lines, feed):
    schema = RAW_SCHEMAS[feed]
    files = {}
    for r in lines:
        if r["feed"] == feed:
            files.setdefault(r["file_name"], []).append(r)
    out = {}
    for name, rows in files.items():
        parsed, ok = [], True
        for r in sorted(rows, key=lambda x: x["line_no"]):
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if r["line_no"] == 1 or text == "":
                continue
            parts = text.split(";")
            if len(parts) != len(schema.fields):
                ok = False
                break
            values = {}
            for f, p in zip(schema.fields, parts):
                v = None if p == "" else p
                if v is not None and f.dataType.typeName() in ("long", "integer"):
                    bits = 63 if f.dataType.typeName() == "long" else 31
                    if not re.fullmatch(r"[+-]?[0-9]+", v) or not -(2**bits) <= int(v) < 2**bits:
                        ok = False
                        break
                    v = int(v)
                values[f.name] = v
            if not ok:
                break
            parsed.append({"file_name": name, "line_no": r["line_no"], **values})
        if ok:
            out.update({(p["file_name"], p["line_no"]): p for p in parsed})
    return out


def test_ingest_matches_brute_force(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "feed_lines.parquet")
    lines = spark.read.parquet(path)
    raw = pq.read_table(path).to_pylist()
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for feed in ("customers", "products", "orders"):
        got = {(r["file_name"], r["line_no"]): r.asDict() for r in ingest_feed(spark, lines, feed, wh).collect()}
        assert got == _brute_force(raw, feed), feed
    steps = [r for r in wh.log("step_run")]
    assert {r["step_status"] for r in steps} == {"SUCCESSFUL", "FAILED"}
    assert all(r["load_type"] == "FULL" for r in steps)


def test_files_on_disk_read_as_numbered_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "products_1.csv"), "w", newline="") as fh:
        fh.write("product_id;product_name;category;sub_category\r\n1;Desk;Furniture;Tables\r\n\r\n2;Pen;Office Supplies;Pens\r\n")
    lines = number_lines(read_split_lines(spark, folder, "products"), _stage)
    got = sorted((r["line_no"], r["line"]) for r in lines.collect())
    assert got[0][0] == 1 and [g[0] for g in got] == [1, 2, 3, 4]
    rows = sorted(r["product_id"] for r in well_formed_rows(lines, "products").collect())
    assert rows == [1, 2]


def _stage(df, name):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/" + name
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def test_many_tasks_read_one_file(spark):
    """Lines of a file in many splits have the numbers that the whole file gives them."""
    rnd, folder = random.Random(7), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {}
    for name in ("orders_1.csv", "orders_2.csv"):
        texts[name] = ["é" * rnd.choice([0, 1, 5, 300]) + str(i) + rnd.choice(["", "\r"]) for i in range(3_000)]
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            fh.write("\n".join(texts[name]))
    sizes = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        lines = read_split_lines(spark, folder, "orders")
        assert lines.rdd.getNumPartitions() > 20
        found = number_lines(lines, _stage).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r["file_name"], r["line_no"], r["line"]) for r in found) == [
        (name, i + 1, line) for name in sorted(texts) for i, line in enumerate(texts[name])
    ]


def test_the_bronze_table_follows_the_delivered_files(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = {"a.csv": ["h", "1;Desk;Furniture;Tables"], "b.csv": ["h", "2;Pen;Office Supplies;Pens"], "gone.csv": ["h", "9;Old;Furniture;Tables"]}
    ingest_feed(spark, _lines(spark, first), "products", wh)
    second = {"a.csv": ["h", "1;Desk;Furniture"], "b.csv": ["h", "2;Pen;Office Supplies;Pens", "3;Ink;Office Supplies;Ink"]}
    loaded = ingest_feed(spark, _lines(spark, second), "products", wh)
    assert sorted(r["product_id"] for r in loaded.collect()) == [2, 3]
    current = sorted((r["file_name"], r["product_id"]) for r in feed_table(spark, wh, "products").collect())
    assert current == [("a.csv", 1), ("b.csv", 2), ("b.csv", 3)]
    assert sorted(r["product_id"] for r in wh.read("bronze.products").collect()) == [1, 2, 3]
    ingest_feed(spark, _lines(spark, {"a.csv": ["h", "x"]}), "products", wh)
    assert wh.read("bronze.products").count() == wh.table_rows("bronze.products") == 3
