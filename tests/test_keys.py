import tempfile

import pytest

from ledgerstar.operators import keys
from ledgerstar.plans.store import Warehouse


@pytest.mark.parametrize("per_partition", [1, 7, 1000])
def test_ordinals_follow_id_order_across_partitions(spark, monkeypatch, per_partition):
    monkeypatch.setattr(keys, "ROWS_PER_PARTITION", per_partition)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ids = [5000123, -4, 17, 3, 10**12, 42, 8, 9, 2**40, 11, 12, 0]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id bigint")
    got = keys.number_in_order(df, "customer_id", len(ids), lambda d, name: wh.stage(d, name))
    pairs = sorted((r["customer_id"], r["_ordinal"]) for r in got.collect())
    assert pairs == [(i, n + 1) for n, i in enumerate(sorted(ids))]
