"""Write a layer's table laid out for date and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.calendar import month_start
from wareloom.session import latest_version, next_version


def write_layer(
    df: DataFrame,
    path: str,
    partition_col: str,
    partition_value: Column,
    sort_cols: Sequence[str],
) -> None:
    """Replace the content of the layer at ``path`` with ``df``, split into
    folders by ``partition_col`` and sorted by ``sort_cols`` inside each file.

    Each write is a new version below ``path``; :func:`read_layer` reads the
    newest, so writing twice gives the same content and old files are never
    deleted under a reader.

    Rows are range-partitioned on (partition value, sort keys) before the
    write, so one busy month spreads over several tasks instead of one, and
    every file holds a sorted run whose Parquet statistics let key lookups
    skip row groups.  ``df`` must not be read from ``path`` itself.
    """
    laid = df.withColumn(partition_col, partition_value)
    keys = [partition_col, *sort_cols]
    (
        laid.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .partitionBy(partition_col)
        .parquet(next_version(df.sparkSession, path))
    )


def write_orders_by_month(orders: DataFrame, path: str) -> None:
    """Order headers split by order month, sorted by order code."""
    write_layer(orders, path, "order_month", month_start(F.col("order_date")), ["order_code"])


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the layer at ``path``."""
    return spark.read.parquet(latest_version(spark, path))
