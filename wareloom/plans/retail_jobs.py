"""Ready-to-run shop jobs over a folder of raw tables.

Each function takes ``(spark, folder)``; the operational layer and the
warehouse are built once per session (see :mod:`wareloom.plans.layers`) and
the functions return DataFrames read back from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.plans import layers
from wareloom.plans.retail_load import audit, read_rejects
from wareloom.plans.warehouse import Warehouse


def run_retail_source_load(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the ten operational tables after the load."""
    return audit(spark, layers.operational(spark, folder))


def run_retail_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the load: raw rows set aside with each broken rule."""
    return read_rejects(spark, layers.operational(spark, folder))


def run_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the ten warehouse tables after a refresh."""
    return Warehouse(spark, layers.warehouse_single(spark, folder)).counts()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Warehouse(spark, layers.warehouse_single(spark, folder)).read(name)


def run_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_category")


def run_dim_breed(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_breed")


def run_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_supplier")


def run_dim_customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_customer")


def run_dim_pet(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_pet")


def run_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_product")


def run_bridge_pet_tag(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "bridge_pet_tag")


def run_fact_pet_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "fact_pet_sales")


def run_fact_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "fact_product_sales").withColumn(
        "line_total", F.col("line_total").cast("decimal(12,2)")
    )


def order_dates(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, both included."""
    from wareloom.functions.calendar import date_series

    bounds = orders.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    return bounds.select(F.explode(date_series(F.col("_lo"), F.col("_hi"))).alias("full_date"))


def run_date_series(spark: SparkSession, folder: str) -> DataFrame:
    from wareloom.session import read_table

    return order_dates(read_table(spark, folder, "shop_orders"))


AUDITED_TABLES = (
    "breeds", "products", "pets", "shoppers", "shop_orders", "order_lines",
    "gym_members", "gym_checkins", "hotel_bookings", "net_users", "photos", "net_activity",
)


def run_row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every input table, repeats counted."""
    from wareloom.operators.loading import row_counts
    from wareloom.session import read_table

    return row_counts({n: read_table(spark, folder, n) for n in AUDITED_TABLES}, "tbl", "rows")


def run_write_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Order headers written split by order month and read back."""
    from wareloom.session import fresh_path, read_table
    from wareloom.sources.layers import read_layer, write_orders_by_month

    path = fresh_path(spark, "orders-by-month")
    write_orders_by_month(read_table(spark, folder, "shop_orders"), path)
    return read_layer(spark, path)


# ------------------------------------------------------ reference SQL (DuckDB)

ORDER_DATES_SQL = """
SELECT CAST(d AS DATE) AS full_date
FROM (
    SELECT unnest(generate_series(CAST(CAST(min(order_date) AS DATE) AS TIMESTAMP),
                                  CAST(CAST(max(order_date) AS DATE) AS TIMESTAMP),
                                  INTERVAL 1 DAY)) AS d
    FROM shop_orders
)
"""

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in AUDITED_TABLES
)
