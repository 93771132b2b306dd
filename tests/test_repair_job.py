"""The repair job fails on values that it reads but does not return."""

import pytest

from ledgerstar.plans import jobs
from ledgerstar.sources.raw import raw_schema

# A made-up order line.
LINE = {
    "order_id": 1, "customer_id": 2, "product_id": 3, "order_date": "3/1/2021", "shipping_date": None, "sales": "20,00",
    "quantity": 2, "discount": "0", "profit": "1,00", "unit_price": "10,00", "delivery": 1,
}


@pytest.mark.parametrize("broken", [{}, {"order_date": "31/02/2024"}, {"shipping_date": "soon"}, {"profit": "1.234,50"}])
def test_unreadable_values_fail_the_job(spark, scratch, broken):
    schema = raw_schema("orders")
    line = LINE | broken
    spark.createDataFrame([tuple(line[c] for c in schema.fieldNames())], schema).write.parquet(f"{scratch}/orders_raw.parquet")
    repaired = jobs.repair_order_amounts(spark, scratch)
    if broken:
        with pytest.raises(Exception, match="31/02/2024|soon|1.234,50"):
            repaired.collect()
    else:
        assert [float(r["net_sales"]) for r in repaired.collect()] == [20.0]
