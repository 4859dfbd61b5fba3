"""Streaming load of order headers as files land.

Each micro-batch is a delivery to stored tables: it judges its rows by the order
rules of the shop load, sets the invalid ones aside with every rule they break,
and adds the earliest-landed valid row of each order code not stored yet.  The
newest landed day is kept back until a later one lands or the input is closed,
so it doesn't matter how files are cut into micro-batches, only that rows of
earlier days land first.  A micro-batch delivered again after a restart is
skipped, and one that stopped half-way leaves nothing that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wareloom.operators.loading import insert_if_absent
from wareloom.plans.retail_load import broken_order_rules
from wareloom.session import cut_lineage, work_tables
from wareloom.sources.deliveries import Deliveries

ORDER_SCHEMA = (
    "order_code string, customer_email string, order_date timestamp_ntz, status string, "
    "payment_method string, total_amount decimal(10,2), shipping_city string, "
    "shipping_country string, landed_at timestamp_ntz"
)
REJECT_SCHEMA = "order_code string, rule string, batch date"


def take_orders(
    spark: SparkSession,
    rows: DataFrame,
    customers: DataFrame,
    path: str,
    key: str | None = None,
    day_complete: bool = True,
) -> None:
    """Load ``rows`` into the tables below ``path``; see
    :func:`wareloom.plans.visit_store.take_delivery` for the options."""
    store = Deliveries(spark, path, key)
    if store.is_finished:
        return
    with work_tables():
        waiting = store.held(ORDER_SCHEMA).unionByName(rows)
        ready = waiting if day_complete else store.hold_newest_day(cut_lineage(waiting), "landed_at")
        checked = cut_lineage(broken_order_rules(ready, customers))
        store.add(
            "rejects", checked.select("order_code", F.explode("_broken").alias("rule"), F.to_date("landed_at").alias("batch"))
        )
        valid = checked.where(F.size("_broken") == 0).select(*waiting.columns)
        store.add("order", insert_if_absent(store.read("order", ORDER_SCHEMA), valid, "order_code", ["landed_at"]))
        store.finish()


def stored_orders(spark: SparkSession, path: str) -> DataFrame:
    return Deliveries(spark, path).read("order", ORDER_SCHEMA)


def rejected_orders(spark: SparkSession, path: str) -> DataFrame:
    """One row per refused order row and rule it breaks, with its landed day."""
    return Deliveries(spark, path).read("rejects", REJECT_SCHEMA)


def start_order_stream(
    spark: SparkSession,
    landing: str,
    customers: DataFrame,
    path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Process every file available in ``landing`` and stop.

    Restarting with the same ``checkpoint`` continues after the last
    finished micro-batch.
    """
    reader = spark.readStream.schema(ORDER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(
            lambda rows, n: take_orders(spark, rows, customers, path, key=f"batch-{n}", day_complete=False)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def close_input(spark: SparkSession, customers: DataFrame, path: str) -> None:
    """Load the newest landed day, of which no more rows will land."""
    take_orders(spark, spark.createDataFrame([], ORDER_SCHEMA), customers, path)
