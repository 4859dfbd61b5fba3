"""Streaming gym visit job: check-in files -> fact, calendar and staging.

Each micro-batch is a delivery to the stored tables of the visit job
(:func:`wareloom.plans.visit_store.take_delivery`): it skips check-ins received
before, runs a batch for every arrival day it completes and writes only what is
new.  The newest arrival day is kept back until a later one lands or the input
is closed, so it doesn't matter how files are cut into micro-batches, only that
rows of earlier arrival days land first.  A micro-batch delivered again after a
restart changes nothing.  Late halves never expire, so there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wareloom.plans.visit_store import take_delivery


def start_visit_stream(
    spark: SparkSession,
    landing: str,
    schema: str,
    members: DataFrame,
    store: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Process the check-in files available in ``landing`` and stop."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(
            lambda rows, n: take_delivery(spark, rows, members, store, key=f"batch-{n}", day_complete=False)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def close_input(spark: SparkSession, schema: str, members: DataFrame, store: str) -> None:
    """Run the batch of the newest arrival day, of which no more rows will land."""
    take_delivery(spark, spark.createDataFrame([], schema), members, store)
