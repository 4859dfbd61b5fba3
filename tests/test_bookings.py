"""Nesting relational booking tables into documents, and the command script.
Guest names and hotels are made up for the tests."""

import datetime as dt

from wareloom.plans import bookings as B
from wareloom.sources.documents import read_documents

d = dt.date


def _tables(spark):
    return dict(
        hotel=spark.createDataFrame([(1, "Harbor Inn"), (2, None)], "hotel_id bigint, hotel_name string"),
        room=spark.createDataFrame([(10, 20, 2), (11, 30, None)], "room_id bigint, size int, capacity int"),
        facility=spark.createDataFrame([(1, "TV"), (2, "desk")], "facility_id bigint, name string"),
        room_facility=spark.createDataFrame(
            [(3, 10, 1), (1, 10, 2), (2, 10, 1)], "room_facility_id bigint, room_id bigint, facility_id bigint"
        ),
        guest=spark.createDataFrame(
            [(1, "Ann Ek", d(1990, 1, 1)), (2, "Bo Li", None), (3, "Cy Do", d(1980, 5, 5))],
            "guest_id bigint, name string, birthday date",
        ),
        booking=spark.createDataFrame(
            [
                (100, 1, 10, 1, d(2024, 1, 1), d(2024, 1, 3), None),
                (101, 2, 11, 2, d(2024, 2, 1), d(2024, 2, 2), "late"),
            ],
            "booking_id bigint, hotel_id bigint, room_id bigint, guest_id bigint, start_date date, "
            "end_date date, notes string",
        ),
        booking_guest=spark.createDataFrame(
            [(7, 100, 3), (5, 100, 2)], "booking_guest_id bigint, booking_id bigint, guest_id bigint"
        ),
    )


def test_nest_bookings(spark):
    t = _tables(spark)
    docs = {r["booking_id"]: r for r in B.nest_bookings(**t).collect()}
    first = docs[100]
    assert first["hotel_name"] == "Harbor Inn"
    assert first["room"]["facilities"] == ["desk", "TV", "TV"]
    assert [g["name"] for g in first["additional_guests"]] == ["Bo Li", "Cy Do"]
    assert first["notes"] is None
    second = docs[101]
    assert second["hotel_name"] is None and second["room"]["facilities"] == []
    assert second["additional_guests"] == [] and second["room"]["capacity"] is None


def test_command_script(spark):
    docs = B.nest_bookings(**_tables(spark))
    result = B.run_command_script(docs)
    assert result.found.count() == 0
    counts = {r[0]: r[1] for r in result.counts.collect()}
    assert counts == {"Harbor Inn": 1, None: 1}
    renamed = B.rename_facility_at_hotel(docs, hotel="Harbor Inn")
    facilities = {r["booking_id"]: r["room"]["facilities"] for r in renamed.collect()}
    assert facilities[100] == ["desk", "flat-screen TV", "flat-screen TV"]


def test_overbooked_nights(spark):
    # made-up stays: 1 and 2 share one night, 3 starts as 2 ends, 4 has no night
    stays = [(1, 7, 1, 3), (2, 7, 2, 4), (3, 7, 4, 5), (4, 7, 2, 2), (5, 8, 1, 9)]
    docs = spark.createDataFrame(stays, "booking_id bigint, room_id bigint, a int, b int").selectExpr(
        "booking_id", "struct(room_id) AS room", "make_date(2024, 1, a) AS start_date", "make_date(2024, 1, b) AS end_date"
    )
    got = [(r["room_id"], r["night"].day, r["bookings"], r["booking_ids"]) for r in B.overbooked_nights(docs).collect()]
    assert got == [(7, 2, 2, [1, 2])]


def test_room_free_periods(spark):
    # made-up stays: in room 7 one lies within another and one has no night; room 9 is never slept in
    stays = [(7, 3, 9, 2), (7, 4, 5, None), (7, 9, 10, 3), (7, 12, 14, 1), (7, 1, 1, 4), (8, 1, 20, None), (9, 5, 5, 2)]
    docs = spark.createDataFrame(stays, "room_id bigint, a int, b int, capacity int").selectExpr(
        "struct(room_id, capacity) AS room", "make_date(2024, 1, a) AS start_date", "make_date(2024, 1, b) AS end_date"
    )
    free = lambda d: sorted((r.room_id, r.free_from.day, r.free_to.day, r.nights, r.capacity) for r in B.room_free_periods(d).collect())
    assert free(docs) == [(7, 1, 3, 2, 4), (7, 10, 12, 2, 4), (7, 14, 20, 6, 4)]
    assert free(docs.union(docs)) == free(docs)
    assert free(docs.limit(0)) == []


def test_documents_from_one_array(spark, tmp_path):
    (tmp_path / "docs.json").write_text('[{"id": 1, "tags": []},\n {"id": 2, "tags": null}]')
    docs = read_documents(spark, str(tmp_path), "id bigint, tags array<string>", array_file=True)
    assert sorted((r["id"], r["tags"]) for r in docs.collect()) == [(1, []), (2, None)]
