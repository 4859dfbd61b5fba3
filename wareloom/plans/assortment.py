"""What to stock and what to offer together, from the loaded shop tables.

Functions take the dict of operational tables; each ``run_*`` function loads
them from a folder of raw tables first.  Cancelled orders never count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.plans import layers
from wareloom.plans.retail_load import OPERATIONAL_TABLES_SQL, read_operational

CANCELLED = "cancelled"


def products_bought_together(oltp: dict[str, DataFrame], least_orders: int = 5) -> DataFrame:
    """Pairs of products that at least ``least_orders`` orders hold, with their
    lift: how many times more often than if products were picked by chance.

    Products in fewer orders than that are dropped before pairs are made, and
    an order's pairs are counted where they arise before they are shuffled."""
    held = (
        oltp["order_product"]
        .join(oltp["order"].where(F.col("status") != CANCELLED).select("order_code"), "order_code")
        .select("order_code", "product_code")
        .distinct()
    )
    orders = held.groupBy("product_code").agg(F.count("order_code").alias("orders")).where(F.col("orders") >= least_orders)
    often = held.join(orders.select("product_code"), "product_code", "left_semi")
    pairs = (
        often.withColumnRenamed("product_code", "product_a")
        .join(often.withColumnRenamed("product_code", "product_b"), "order_code")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("order_code").alias("orders_together"))
        .where(F.col("orders_together") >= least_orders)
    )
    every = held.agg(F.count_distinct("order_code").cast("double").alias("_n"))
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(every))  # one row
        .select(
            "product_a",
            "product_b",
            "orders_a",
            "orders_b",
            "orders_together",
            (F.col("orders_together") * F.col("_n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = (
    "WITH "
    + OPERATIONAL_TABLES_SQL
    + """,
baskets AS (
    SELECT order_code, list(DISTINCT product_code) AS products
    FROM order_product JOIN "order" USING (order_code) WHERE status <> 'cancelled' GROUP BY order_code
),
items AS (SELECT order_code, products, unnest(products) AS product_a FROM baskets),
pairs AS (SELECT product_a, unnest(products) AS product_b FROM items),
totals AS (SELECT product_a AS product, count(*) AS orders FROM items GROUP BY product_a)
SELECT p.product_a, p.product_b, a.orders AS orders_a, b.orders AS orders_b, count(*) AS orders_together,
       count(*) * (SELECT count(*) FROM baskets)::DOUBLE / (a.orders * b.orders) AS lift
FROM pairs p JOIN totals a ON a.product = p.product_a JOIN totals b ON b.product = p.product_b
WHERE p.product_a < p.product_b
GROUP BY p.product_a, p.product_b, a.orders, b.orders HAVING count(*) >= 5
"""
)


def product_demand_forecast(
    oltp: dict[str, DataFrame], first_month: str = "2026-10-01", months: int = 3, prior_months: float = 1.0
) -> DataFrame:
    """Units expected per product in each of ``months`` months from
    ``first_month`` on, beside those really sold then.

    The forecast is the product's level times the month's season, both from
    orders before ``first_month``.  The level is the average of its last twelve
    months, or of those since its first sale if fewer, drawn towards the
    average product as if it had sold like that for ``prior_months`` more; a
    product that never sold is expected to sell like the average one.  The
    season is the share of that calendar month in all units of up to three whole
    years, or even where there is no whole year yet."""
    start = F.lit(first_month).cast("date")
    monthly = (
        oltp["order_product"]
        .join(oltp["order"].where(F.col("status") != CANCELLED).select("order_code", "order_date"), "order_code")
        .groupBy("product_code", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("quantity").cast("long").alias("units"))
    )
    past = monthly.where(F.col("month") < start)

    # one row per month of the shop's history, so the joins below stay tiny
    shop = past.groupBy("month").agg(F.sum("units").alias("units"))
    years = shop.agg(F.least(F.floor(F.months_between(start, F.min("month")) / 12), F.lit(3)).cast("int").alias("years"))
    whole_years = shop.crossJoin(F.broadcast(years)).where(F.col("month") >= F.add_months(start, -12 * F.col("years")))
    ahead = oltp["order"].sparkSession.range(months).select(F.add_months(start, F.col("id").cast("int")).alias("ahead"))
    seasons = (
        ahead.join(F.broadcast(whole_years), F.lit(True), "left")
        .groupBy("ahead")
        .agg(
            F.coalesce(
                F.try_divide(12.0 * F.sum(F.when(F.month("month") == F.month("ahead"), F.col("units")).otherwise(0)), F.sum("units")),
                F.lit(1.0),
            ).alias("season")
        )
    )

    recent = past.groupBy("product_code").agg(
        F.least(F.months_between(start, F.min("month")), F.lit(12.0)).alias("known"),
        F.sum(F.when(F.col("month") >= F.add_months(start, -12), F.col("units")).otherwise(0)).alias("recent"),
    )
    average = recent.agg(F.coalesce(F.try_divide(F.sum("recent"), F.sum("known")), F.lit(0.0)).alias("average"))
    known, sold = F.coalesce("known", F.lit(0.0)), F.coalesce("recent", F.lit(0))
    level = (sold + prior_months * F.col("average")) / (known + prior_months)
    return (
        oltp["product"]
        .select("product_code")
        .join(recent, "product_code", "left")
        .crossJoin(F.broadcast(average))  # one row
        .crossJoin(F.broadcast(seasons))  # a row per forecast month
        .join(monthly.withColumnRenamed("month", "ahead"), ["product_code", "ahead"], "left")
        .select(
            "product_code",
            F.col("ahead").alias("month"),
            F.coalesce("units", F.lit(0)).cast("long").alias("units_sold"),
            (level * F.col("season")).alias("forecast"),
        )
    )


def _oltp(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_operational(spark, layers.operational(spark, folder))


def run_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(_oltp(spark, folder))


def run_product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return product_demand_forecast(_oltp(spark, folder))
