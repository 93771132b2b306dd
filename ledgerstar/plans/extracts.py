"""Loading a folder of extract files into a lasting warehouse.

A scheduler calls :func:`load_folder` whenever files may have arrived: deliveries that the load log
has as finished are left alone. The other two run one layer, or a whole delivery, again on request.
Every function returns the steps of all jobs so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerstar.plans.refresh import job_report, refresh_layer, rerun_delivery, run_deliveries
from ledgerstar.plans.store import Warehouse
from ledgerstar.sources.files import deliveries_in, read_extract_folder


def _source(folder: str) -> str:
    """How the log names the files of a bronze step."""
    return folder.rstrip("/").replace("{", "{{").replace("}", "}}") + "/delivery={delivery}/{table}*"


def load_folder(wh: Warehouse, folder: str) -> DataFrame:
    """Load every delivery of ``folder`` that is not loaded yet, in order, from files to the star.

    A malformed file costs its feed the delivery and changes no table; the error log names it. An
    empty file counts as none. An interrupted load goes on where it stopped."""
    run_deliveries(wh, read_extract_folder(wh.spark, folder), deliveries_in(wh.spark, folder), source=_source(folder))
    return job_report(wh)


def load_layer(wh: Warehouse, folder: str, layer: str, delivery: int | None = None) -> DataFrame:
    """Run the steps of ``layer`` (bronze, silver or gold) for a delivery, the latest if none is
    given, on the tables as they stand."""
    if delivery is None:
        delivery = deliveries_in(wh.spark, folder)[-1]
    refresh_layer(wh, read_extract_folder(wh.spark, folder), layer, delivery, source=_source(folder))
    return job_report(wh)


def load_again(wh: Warehouse, folder: str, delivery: int) -> DataFrame:
    """Run all steps of a delivery once more, for example after a broken file was replaced."""
    rerun_delivery(wh.spark, read_extract_folder(wh.spark, folder), wh, delivery, source=_source(folder))
    return job_report(wh)
