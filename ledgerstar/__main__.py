"""Command line: ``python -m ledgerstar <command> ...``.

    refresh  TABLES_DIR [--root ROOT]                       run or resume the warehouse refresh
    load     FOLDER [--root ROOT]                           load new deliveries of extract files
    layer    LAYER FOLDER [--delivery N] [--root ROOT]      run bronze, silver or gold again
    again    DELIVERY FOLDER [--root ROOT]                  run one delivery again
    report   NAME TABLES_DIR [--out PATH]                   run one job and print (or write) it
    list                                                    list the job names

The results of the first four are the logged steps. Without ``--root`` the warehouse lies under the
shared folder of the session.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.plans import extracts, jobs
from ledgerstar.plans.refresh import LAYERS, step_report
from ledgerstar.plans.star import build_warehouse
from ledgerstar.plans.store import Warehouse, shared_root
from ledgerstar.session import builder


def _job_names() -> list[str]:
    return sorted(n for n in jobs.__all__ if callable(getattr(jobs, n)) and n not in ("warehouse", "warehouse_root", "star", "deliveries"))


def _print(df: DataFrame) -> None:
    """Every row, tab-separated; only one partition at a time is held here."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def _extract_warehouse(spark: SparkSession, folder: str, root: str | None) -> Warehouse:
    return Warehouse(spark, root or shared_root(spark, "extracts-" + hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerstar")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh, load, layer, again = (sub.add_parser(name) for name in ("refresh", "load", "layer", "again"))
    refresh.add_argument("tables_dir")
    layer.add_argument("layer", choices=LAYERS)
    again.add_argument("delivery", type=int)
    for command in (load, layer, again):
        command.add_argument("folder")
    layer.add_argument("--delivery", type=int)
    for command in (refresh, load, layer, again):
        command.add_argument("--root")
    report = sub.add_parser("report")
    report.add_argument("name", choices=_job_names())
    report.add_argument("tables_dir")
    report.add_argument("--out")
    sub.add_parser("list")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in _job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = builder().getOrCreate()
    if args.command == "refresh":
        _print(step_report(build_warehouse(spark, args.tables_dir, args.root or jobs.warehouse_root(spark, args.tables_dir))))
    elif args.command == "report":
        df = getattr(jobs, args.name)(spark, args.tables_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            _print(df)
    else:
        wh = _extract_warehouse(spark, args.folder, args.root)
        if args.command == "load":
            _print(extracts.load_folder(wh, args.folder))
        elif args.command == "layer":
            _print(extracts.load_layer(wh, args.folder, args.layer, args.delivery))
        else:
            _print(extracts.load_again(wh, args.folder, args.delivery))


if __name__ == "__main__":
    main()
