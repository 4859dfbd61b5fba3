"""Each job against its DuckDB reference SQL, on the small and the odd tables."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from wareloom.plans import assortment, bookings, photos, reports, retail_jobs, retail_load, shop_checks, shop_queries, visits, warehouse

TABLES = (
    "breeds", "products", "pets", "shoppers", "shop_orders", "order_lines", "gym_members",
    "gym_checkins", "hotel_bookings", "net_users", "photos", "net_activity",
)

CASES = {
    "check_not_null": (shop_checks.run_check_not_null, shop_checks.NOT_NULL_VIOLATIONS_SQL),
    "check_unique": (shop_checks.run_check_unique, shop_checks.UNIQUE_VIOLATIONS_SQL),
    "check_foreign_key": (shop_checks.run_check_foreign_key, shop_checks.REFERENCE_VIOLATIONS_SQL),
    "check_range": (shop_checks.run_check_range, shop_checks.RANGE_VIOLATIONS_SQL),
    "check_domain": (shop_checks.run_check_domain, shop_checks.DOMAIN_VIOLATIONS_SQL),
    "check_types": (shop_checks.run_check_types, shop_checks.TYPE_VIOLATIONS_SQL),
    "date_series": (retail_jobs.run_date_series, retail_jobs.ORDER_DATES_SQL),
    "row_count_audit": (retail_jobs.run_row_count_audit, retail_jobs.ROW_COUNTS_SQL),
    "doc_find_in_array": (bookings.run_doc_find_in_array, bookings.FIND_WITH_TV_AND_GUEST_SQL),
    "doc_delete_one": (bookings.run_doc_delete_one, bookings.DELETE_FIRST_BOOKING_SQL),
    "doc_update_one": (bookings.run_doc_update_one, bookings.SET_NOTES_OF_FIRST_BOOKING_SQL),
    "doc_update_array": (bookings.run_doc_update_array, bookings.RENAME_FACILITY_SQL),
    "doc_group_count": (bookings.run_doc_group_count, bookings.BOOKINGS_PER_HOTEL_SQL),
    "booking_command_script": (bookings.run_booking_command_script, bookings.SCRIPT_BOOKINGS_PER_HOTEL_SQL),
    "photo_graph_build": (photos.run_photo_graph_build, photos.GRAPH_EDGES_SQL),
    "graph_set_property": (photos.run_graph_set_property, photos.EDITED_COMMENTS_SQL),
    "graph_delete_edges": (photos.run_graph_delete_edges, photos.REMAINING_FOLLOWS_SQL),
    "graph_feed": (photos.run_graph_feed, photos.FEED_SQL),
    "graph_like_count": (photos.run_graph_like_count, photos.LIKE_COUNTS_SQL),
    "graph_recommend": (photos.run_graph_recommend, photos.RECOMMENDATIONS_SQL),
    "photo_command_script": (photos.run_photo_command_script, photos.SCRIPT_RECOMMENDATIONS_SQL),
    "graph_create_edges": (photos.run_graph_create_edges, photos.NEW_FOLLOWS_SQL),
    "users_also_followed": (photos.run_users_also_followed, photos.ALSO_FOLLOWED_SQL),
    "overbooked_nights": (bookings.run_overbooked_nights, bookings.OVERBOOKED_NIGHTS_SQL),
    "room_free_periods": (bookings.run_room_free_periods, bookings.ROOM_FREE_PERIODS_SQL),
    "products_bought_together": (assortment.run_products_bought_together, assortment.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_cohorts": (reports.run_customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    "gym_peak_occupancy": (visits.run_gym_peak_occupancy, visits.PEAK_OCCUPANCY_SQL),
    "visit_dates_all_batches": (visits.run_visit_dates_all_batches, visits.OBSERVED_DATES_SQL),
    "visit_dates": (visits.run_visit_dates, visits.OBSERVED_DATES_SQL),
    "visit_flag_invalid": (visits.run_visit_flag_invalid, visits.FLAG_INVALID_SQL),
    "visit_flag_incomplete": (visits.run_visit_flag_incomplete, visits.FLAG_INCOMPLETE_SQL),
    "visit_consolidate": (visits.run_visit_consolidate, visits.CONSOLIDATE_SQL),
    "visit_measures": (visits.run_visit_measures, visits.MEASURE_SQL),
    "visit_staging_purge": (visits.run_visit_staging_purge, visits.PURGE_SQL),
    "retail_source_load": (retail_jobs.run_retail_source_load, retail_load.LOADED_ROW_COUNTS_SQL),
    "retail_load_rejects": (retail_jobs.run_retail_load_rejects, retail_load.REJECTED_ROWS_SQL),
}
CASES.update(
    {
        name: (getattr(reports, "run_" + name), getattr(reports, const))
        for name, const in reports.REPORT_SQL.items()
    }
)
CASES.update(
    {
        name: (getattr(retail_jobs, "run_" + name), sql)
        for name, sql in warehouse.DIMENSION_SQL.items()
    }
)
CASES.update({name: (getattr(shop_queries, name), sql) for name, sql in shop_queries.BLOCK_SQL.items()})
CASES["warehouse_refresh"] = (retail_jobs.run_warehouse_refresh, warehouse.WAREHOUSE_ROW_COUNTS_SQL)


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    fn, sql = CASES[name]
    got = fn(spark, folder)
    expected = duck.execute(sql).fetchall()
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected)
    assert _bag(rows) == _bag(expected)
