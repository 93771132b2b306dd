"""Fixed schemas of every table the warehouse reads or writes.

Schemas are declared, never inferred: raw extracts keep dates and money as text,
silver money carries 3 decimals, gold money 2.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SILVER_MONEY = DecimalType(10, 3)
GOLD_MONEY = DecimalType(10, 2)
PARSED_MONEY = DecimalType(10, 2)

# Raw extract rows, as one delivery of the source system provides them.
CUSTOMERS_RAW = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("postal_code", IntegerType()),
    ("city", StringType()),
    ("country", StringType()),
    ("score", IntegerType()),
)
PRODUCTS_RAW = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
)
ORDERS_RAW = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("order_date", StringType()),
    ("shipping_date", StringType()),
    ("sales", StringType()),
    ("quantity", IntegerType()),
    ("discount", StringType()),
    ("profit", StringType()),
    ("unit_price", StringType()),
)

# Column names of the raw layouts, in file order.
RAW_COLUMNS = {
    "customers": [f.name for f in CUSTOMERS_RAW.fields],
    "products": [f.name for f in PRODUCTS_RAW.fields],
    "orders": [f.name for f in ORDERS_RAW.fields],
}
RAW_SCHEMAS = {"customers": CUSTOMERS_RAW, "products": PRODUCTS_RAW, "orders": ORDERS_RAW}

SILVER_CUSTOMERS = _schema(
    *[(f.name, f.dataType) for f in CUSTOMERS_RAW.fields],
    ("dwh_row_hash", StringType()),
    ("dwh_create_date", TimestampNTZType()),
)
SILVER_PRODUCTS = _schema(
    *[(f.name, f.dataType) for f in PRODUCTS_RAW.fields],
    ("dwh_row_hash", StringType()),
    ("dwh_create_date", TimestampNTZType()),
)
SILVER_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("order_date", DateType()),
    ("shipping_date", DateType()),
    ("gross_sales", SILVER_MONEY),
    ("net_sales", SILVER_MONEY),
    ("quantity", IntegerType()),
    ("discount", SILVER_MONEY),
    ("profit", SILVER_MONEY),
    ("unit_price", SILVER_MONEY),
    ("dwh_row_hash", StringType()),
    ("dwh_create_date", TimestampNTZType()),
)

DIM_CUSTOMERS = _schema(
    ("customer_key", LongType()),
    *[(f.name, f.dataType) for f in CUSTOMERS_RAW.fields],
)
DIM_PRODUCTS = _schema(
    ("product_key", LongType()),
    *[(f.name, f.dataType) for f in PRODUCTS_RAW.fields],
)
FACT_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_key", LongType()),
    ("product_key", LongType()),
    ("order_date", DateType()),
    ("shipping_date", DateType()),
    ("gross_sales", GOLD_MONEY),
    ("net_sales", GOLD_MONEY),
    ("quantity", IntegerType()),
    ("discount", GOLD_MONEY),
    ("profit", GOLD_MONEY),
    ("unit_price", GOLD_MONEY),
)

GOLD_SCHEMAS = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_orders": FACT_ORDERS,
}

# Audit log of the loads: one row per step attempt that reached a final state.
STEP_LOG = _schema(
    ("step_run_id", StringType()),
    ("seq", LongType()),
    ("run_key", StringType()),
    ("job_run_id", LongType()),
    ("delivery", IntegerType()),
    ("step_name", StringType()),
    ("load_type", StringType()),
    ("ingest_layer", StringType()),
    ("ingest_table", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("step_duration_seconds", LongType()),
    ("step_status", StringType()),
    ("source_path", StringType()),
    ("rows_in_source", LongType()),
    ("rows_to_load", LongType()),
    ("rows_updated", LongType()),
    ("rows_inserted", LongType()),
    ("rows_loaded", LongType()),
    ("rows_diff", LongType()),
    ("table_path", StringType()),
    ("write_mode", StringType()),
    ("table_rows", LongType()),
)
JOB_LOG = _schema(
    ("job_run_id", LongType()),
    ("run_key", StringType()),
    ("delivery", IntegerType()),
    ("job_name", StringType()),
    ("job_scope", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("job_duration_seconds", LongType()),
    ("job_status", StringType()),
)
ERROR_LOG = _schema(
    ("step_run_id", StringType()),
    ("job_run_id", LongType()),
    ("error_timestamp", TimestampNTZType()),
    ("step_status", StringType()),
    ("err_procedure", StringType()),
    ("err_class", StringType()),
    ("err_message", StringType()),
)
DQ_LOG = _schema(
    ("step_run_id", StringType()),
    ("job_run_id", LongType()),
    ("delivery", IntegerType()),
    ("dq_timestamp", TimestampNTZType()),
    ("dq_layer_name", StringType()),
    ("dq_table_name", StringType()),
    ("dq_check_name", StringType()),
    ("rows_checked", LongType()),
    ("rows_failed", LongType()),
    ("dq_status", StringType()),
)
