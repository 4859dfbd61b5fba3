"""CSV and layer round trips on hand-made rows.  Emails and codes are made up
for the tests."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter
from decimal import Decimal as M

from wareloom.operators.documents import compare_fields
from wareloom.sources.csv import read_csv, write_csv
from wareloom.sources.documents import read_documents, write_documents
from wareloom.sources.layers import read_layer, write_orders_by_month

SCHEMA = (
    "order_code string, customer_email string, order_date timestamp_ntz, status string, "
    "payment_method string, total_amount decimal(10,2), shipping_city string, shipping_country string, "
    "landed_at timestamp_ntz"
)
T = dt.datetime
ROWS = [
    ("O1", "ann@x ", T(2024, 1, 5, 10, 0, 0, 123456), "placed", "card", M("1.50"), None, "", T(2024, 1, 5, 11)),
    ("O2", "BO@X", T(2024, 2, 1), ' say "hi"', "cash", M("0.00"), "a, b", "line\nbreak", T(2024, 2, 1, 9)),
    ("O3", "zoë@x", T(2024, 2, 9), "", None, M("-2.25"), '""', "Ålesund", T(2024, 2, 9, 9)),
]


def test_csv_round_trip_keeps_nulls_empties_and_quotes(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/orders"
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMA, multi_line=True)
    assert Counter(tuple(r) for r in back.collect()) == Counter(ROWS)


def test_json_documents_round_trip(spark):
    schema = "id bigint, notes string, tags array<string>, guests array<struct<name:string,birthday:date>>"
    rows = [(1, None, [], []), (2, "x", ["a", "a"], [("Zoë", None), ("Bo", dt.date(1990, 1, 2))])]
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="json-") + "/docs"
    write_documents(df, path)
    back = {r["id"]: r for r in read_documents(spark, path, df.schema).collect()}
    assert back[1]["notes"] is None and back[1]["tags"] == [] and back[1]["guests"] == []
    assert back[2]["tags"] == ["a", "a"] and back[2]["guests"][0]["name"] == "Zoë"


def test_json_arrays_round_trip(spark):
    # invented notes, some of which look like parts of an array
    rows = [(i, None if i % 3 else f'line\nbreak, "quoted" [{i}], é', ["]", ","][: i % 3]) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, notes string, tags array<string>").repartition(7, "id")
    path = tempfile.mkdtemp(prefix="json-array-") + "/docs"
    with_batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    try:
        write_documents(df, path, array_file=True)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", with_batches)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    read = [json.loads(open(os.path.join(path, f), encoding="utf-8").read()) for f in files]
    assert len(files) > 1 and sum(map(len, read)) == 500 and all("notes" in d for docs in read for d in docs)
    back = read_documents(spark, path, df.schema, array_file=True)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    write_documents(df.limit(0), path + "-empty", array_file=True)
    assert read_documents(spark, path + "-empty", df.schema, array_file=True).count() == 0


def test_fields_are_compared_null_safe(spark):
    schema = "id bigint, room struct<size:int>, guests array<struct<name:string>>"
    a = spark.createDataFrame([(1, (2,), [("x",)]), (2, None, []), (3, (None,), None)], schema)
    b = spark.createDataFrame([(1, (3,), [("x",)]), (2, (None,), []), (4, (1,), [])], schema)
    got = {tuple(r) for r in compare_fields(a, b, "id", ["room.size", "guests.name"]).collect()}
    assert got == {("room.size", 3, 2, 3), ("guests.name", 3, 1, 2)}


def test_month_layer_is_replaced_not_appended(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = tempfile.mkdtemp(prefix="layer-") + "/orders"
    write_orders_by_month(df, path)
    write_orders_by_month(df, path)
    back = read_layer(spark, path)
    assert back.count() == len(ROWS)
    months = {r["order_code"]: r["order_month"] for r in back.collect()}
    assert months == {"O1": dt.date(2024, 1, 1), "O2": dt.date(2024, 2, 1), "O3": dt.date(2024, 2, 1)}
