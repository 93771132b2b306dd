from decimal import Decimal

from ledgerstar.plans.late_orders import late_order_lines
from ledgerstar.sources.raw import raw_schema

# Made-up order lines: two late ones in delivery 2 (one re-sent, one twice), none in 3.
LINES = [
    (1, 10, 1, "3/1/2021", None, "20,00", 2, "0", "1,00", "10,00", 1),
    (1, 10, 1, "3/1/2021", None, "20,00", 2, "0", "1,00", "10,00", 2),
    (2, 10, 1, "31/12/2023", None, "10,00", 1, "0,5", "1,00", "10,00", 2),
    (2, 10, 1, "31/12/2023", None, "10,00", 1, "0,5", "1,00", "10,00", 2),
    (3, 10, 1, "1/1/2024", None, "10,00", 1, "0", "1,00", "10,00", 2),
    (None, 10, 1, None, None, "10,00", 1, "0", "1,00", "10,00", 3),
]


def test_late_lines_per_delivery(spark, scratch):
    spark.createDataFrame(LINES, raw_schema("orders")).write.parquet(f"{scratch}/orders_raw.parquet")
    rows = [tuple(r) for r in late_order_lines(spark, scratch).collect()]
    d = Decimal
    assert rows == [
        (2, 2, d("30.00"), d("25.00"), 1, d("20.00")),
        (3, 0, d("0.00"), d("0.00"), 0, d("0.00")),
        (4, 0, d("0.00"), d("0.00"), 0, d("0.00")),
    ]
