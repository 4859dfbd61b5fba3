"""Materialized layers shared by the reports of one session.

Reports read the operational layer or the warehouse; building those is the
expensive part, so each is built once per session and input folder, written
below the session's shared folder, and read back from Parquet by every
report (short plans, no repeated lineage).
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import SparkSession

from wareloom.plans import retail_load, warehouse
from wareloom.session import folder_state, fresh_path, is_parquet_table, read_table

_BUILT: dict[tuple, str] = {}
# Per replayed warehouse: where its sales facts ended before the last refresh.
_KEYS_BEFORE: dict[str, dict[str, int]] = {}
_LOCK = threading.RLock()

# Replay of two refreshes: the first sees orders landed and extracts dated
# before its run date, the second everything.
REPLAY_RUNS = (
    {"run_date": "2026-01-01", "extracts_through": "2025-12-31", "orders_landed_before": "2026-01-01"},
    {"run_date": "2027-01-01", "extracts_through": None, "orders_landed_before": None},
)


def _memo_key(spark: SparkSession, folder: str, variant: str) -> tuple:
    """A layer is built anew when a table in its folder has changed."""
    return (spark.sparkContext.applicationId, folder.rstrip("/"), folder_state(spark, folder), variant)


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.encode()).hexdigest()[:10]


def operational(spark: SparkSession, folder: str) -> str:
    """Path of the operational layer loaded from the raw tables in ``folder``."""
    with _LOCK:
        key = _memo_key(spark, folder, "oltp")
        path = _BUILT.get(key)
        if path and is_parquet_table(spark, f"{path}/order"):
            return path
        path = fresh_path(spark, f"oltp-{_tag(folder)}")
        retail_load.load(spark, retail_load.read_sources(spark, folder), path)
        _BUILT[key] = path
        return path


def warehouse_single(spark: SparkSession, folder: str) -> str:
    """Warehouse built by one refresh with the default run date."""
    with _LOCK:
        key = _memo_key(spark, folder, "warehouse")
        path = _BUILT.get(key)
        if path and is_parquet_table(spark, f"{path}/fact_product_sales"):
            return path
        oltp = operational(spark, folder)
        path = fresh_path(spark, f"warehouse-{_tag(folder)}")
        warehouse.refresh(spark, oltp, read_table(spark, folder, "shoppers"), path)
        _BUILT[key] = path
        return path


def customer_history(spark: SparkSession, folder: str) -> str:
    """A warehouse with the customer history at least, which needs the extracts
    only: that of :func:`warehouse_single` if it is built."""
    with _LOCK:
        for variant in ("warehouse", "customers"):
            path = _BUILT.get(_memo_key(spark, folder, variant))
            if path and warehouse.Warehouse(spark, path).has_customers():
                return path
        path = fresh_path(spark, f"customers-{_tag(folder)}")
        wh = warehouse.Warehouse(spark, path)
        warehouse.refresh_customers(wh, read_table(spark, folder, "shoppers"), warehouse.DEFAULT_RUN_DATE)
        _BUILT[_memo_key(spark, folder, "customers")] = path
        return path


def warehouse_replayed(spark: SparkSession, folder: str) -> str:
    """Warehouse after two refreshes (see ``REPLAY_RUNS``)."""
    with _LOCK:
        key = _memo_key(spark, folder, "warehouse-replay")
        path = _BUILT.get(key)
        if path and is_parquet_table(spark, f"{path}/fact_product_sales"):
            return path
        oltp = operational(spark, folder)
        path = fresh_path(spark, f"warehouse-replay-{_tag(folder)}")
        shoppers = read_table(spark, folder, "shoppers")
        for run in REPLAY_RUNS:
            _KEYS_BEFORE[path] = warehouse.Warehouse(spark, path).last_keys()
            warehouse.refresh(spark, oltp, shoppers, path, **run)
        _BUILT[key] = path
        return path


def keys_before_last_refresh(path: str) -> dict[str, int]:
    """Largest fact keys that a replayed warehouse had before its last refresh."""
    return _KEYS_BEFORE[path]


def photo_graph(spark: SparkSession, folder: str) -> str:
    """Path of the photo graph built from the network tables in ``folder``:
    ``vertices`` and ``edges``, the edges split into folders by type so a
    pattern reads only the edge types it follows."""
    from wareloom.plans import photos

    with _LOCK:
        key = _memo_key(spark, folder, "photo-graph")
        path = _BUILT.get(key)
        if path and is_parquet_table(spark, f"{path}/edges"):
            return path
        path = fresh_path(spark, f"photo-graph-{_tag(folder)}")
        g = photos.build_graph(
            read_table(spark, folder, "net_users"),
            read_table(spark, folder, "photos"),
            read_table(spark, folder, "net_activity"),
        )
        photos.store_graph(g, path)
        _BUILT[key] = path
        return path


def visit_run(spark: SparkSession, folder: str) -> str:
    """Path of the visit tables written by running the whole check-in feed
    of ``folder``, batch per arrival day (see :func:`visits.write_run`)."""
    from wareloom.plans import visits

    with _LOCK:
        key = _memo_key(spark, folder, "visits")
        path = _BUILT.get(key)
        if path and is_parquet_table(spark, f"{path}/quarantine"):
            return path
        path = fresh_path(spark, f"visits-{_tag(folder)}")
        visits.write_run(spark, folder, path)
        _BUILT[key] = path
        return path
