"""Hotel booking documents: nest relational tables into documents, and run
the collection's command script (find, delete one, update one, update array
elements, count per hotel).

A booking document::

    booking_id, hotel_name,
    room {room_id, size, capacity, facilities[]},
    primary_guest {name, birthday},
    additional_guests [{name, birthday}],
    start_date, end_date, notes
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wareloom.operators import documents as D
from wareloom.session import fresh_path, read_table
from wareloom.sources.documents import read_documents, write_documents

# Parameters of the collection's command script.
FIND_GUEST = "Sami Ulvik"
DELETE_GUEST = "Xeni Ystad"
UPDATE_GUEST = "Sami Ulvik"
UPDATE_NOTES = "arrives after 22:00"
ARRAY_HOTEL = "Harbor Inn"
ARRAY_MATCH = "TV"
ARRAY_VALUE = "flat-screen TV"

DOCUMENT_COLUMNS = (
    "booking_id",
    "hotel_name",
    "room",
    "primary_guest",
    "additional_guests",
    "start_date",
    "end_date",
    "notes",
)


#: Every value of a booking document by its path.
DOCUMENT_FIELDS = (
    "hotel_name",
    "room.room_id",
    "room.size",
    "room.capacity",
    "room.facilities",
    "primary_guest.name",
    "primary_guest.birthday",
    "additional_guests.name",
    "additional_guests.birthday",
    "start_date",
    "end_date",
    "notes",
)


def compare_written(docs: DataFrame, collection: DataFrame) -> DataFrame:
    """Write booking documents as JSON, one per line and as top-level arrays, read
    both back and compare each field with ``collection``."""
    compared = []
    for form in ("lines", "array"):
        path = fresh_path(docs.sparkSession, f"bookings-{form}")
        write_documents(docs, path, array_file=form == "array")
        back = read_documents(docs.sparkSession, path, docs.schema, array_file=form == "array")
        fields = D.compare_fields(back, collection, "booking_id", DOCUMENT_FIELDS)
        compared.append(fields.select(F.lit(form).alias("form"), "*"))
    return compared[0].unionByName(compared[1])


def nest_bookings(
    hotel: DataFrame,
    room: DataFrame,
    facility: DataFrame,
    room_facility: DataFrame,
    guest: DataFrame,
    booking: DataFrame,
    booking_guest: DataFrame,
) -> DataFrame:
    """One document per booking from relational tables.

    ``hotel(hotel_id, hotel_name)``, ``room(room_id, size, capacity)``,
    ``facility(facility_id, name)``,
    ``room_facility(room_facility_id, room_id, facility_id)``,
    ``guest(guest_id, name, birthday)``, ``booking(booking_id, hotel_id,
    room_id, guest_id, start_date, end_date, notes)``,
    ``booking_guest(booking_guest_id, booking_id, guest_id)``.
    The hotel is the booking's own (a room's hotel may be unknown on some
    bookings).  Facilities and additional guests follow their link ids; a
    booking with no additional guests gets ``[]`` and NULL notes stay NULL.
    """
    facilities = D.nest_children(
        room_facility.join(facility, "facility_id"), "room_id", "room_facility_id", F.col("name"), "facilities"
    )
    guests = D.nest_children(
        booking_guest.join(guest, "guest_id"),
        "booking_id",
        "booking_guest_id",
        F.struct(F.col("name"), F.col("birthday")),
        "additional_guests",
    )
    rooms = (
        room.join(facilities, "room_id", "left")
        .select(
            "room_id",
            F.struct(
                F.col("room_id"),
                F.col("size"),
                F.col("capacity"),
                F.coalesce(F.col("facilities"), F.array().cast("array<string>")).alias("facilities"),
            ).alias("room"),
        )
    )
    primary = guest.select(
        F.col("guest_id"), F.struct(F.col("name"), F.col("birthday")).alias("primary_guest")
    )
    empty_guests = F.array().cast("array<struct<name:string,birthday:date>>")
    return (
        booking.join(hotel, "hotel_id", "left")
        .join(rooms, "room_id", "left")
        .join(primary, "guest_id", "left")
        .join(guests, "booking_id", "left")
        .select(
            "booking_id",
            "hotel_name",
            "room",
            "primary_guest",
            F.coalesce(F.col("additional_guests"), empty_guests).alias("additional_guests"),
            "start_date",
            "end_date",
            "notes",
        )
    )


def find_by_primary_guest(docs: DataFrame, name: str = FIND_GUEST) -> DataFrame:
    return D.find(docs, F.col("primary_guest.name") == name)


def find_with_tv_and_guest(docs: DataFrame, facility: str = ARRAY_MATCH, guest: str = FIND_GUEST) -> DataFrame:
    return D.find(
        docs,
        D.array_has("room.facilities", facility) & D.array_has_field("additional_guests", "name", guest),
    )


def delete_first_booking_of(docs: DataFrame, name: str = DELETE_GUEST) -> DataFrame:
    return D.delete_one(docs, F.col("primary_guest.name") == name, "booking_id")


def set_notes_of_first_booking(docs: DataFrame, name: str = UPDATE_GUEST, notes: str = UPDATE_NOTES) -> DataFrame:
    return D.update_one(docs, F.col("primary_guest.name") == name, {"notes": F.lit(notes)}, "booking_id")


def rename_facility_at_hotel(
    docs: DataFrame, hotel: str = ARRAY_HOTEL, match: str = ARRAY_MATCH, value: str = ARRAY_VALUE
) -> DataFrame:
    predicate = (F.col("hotel_name") == hotel) & D.array_has("room.facilities", match)
    return D.update_elements(docs, predicate, "room.facilities", match, value)


def bookings_per_hotel(docs: DataFrame) -> DataFrame:
    return D.group_count(docs, "hotel_name", "total_bookings")


@dataclass
class ScriptResult:
    found: DataFrame
    collection: DataFrame
    counts: DataFrame


def run_command_script(docs: DataFrame) -> ScriptResult:
    """The five commands in order, each seeing the previous ones' effect."""
    found = find_by_primary_guest(docs)
    docs = delete_first_booking_of(docs)
    docs = set_notes_of_first_booking(docs)
    docs = rename_facility_at_hotel(docs)
    return ScriptResult(found=found, collection=docs, counts=bookings_per_hotel(docs))


# ---------------------------------------------------------- ready-made jobs


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hotel_bookings")


def _written(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """Write the edited collection as JSON documents and read it back."""
    path = fresh_path(spark, name)
    write_documents(docs, path)
    return read_documents(spark, path, docs.schema)


def run_doc_find(spark: SparkSession, folder: str) -> DataFrame:
    return find_by_primary_guest(_docs(spark, folder))


def run_doc_find_in_array(spark: SparkSession, folder: str) -> DataFrame:
    return find_with_tv_and_guest(_docs(spark, folder)).select("booking_id")


def run_doc_delete_one(spark: SparkSession, folder: str) -> DataFrame:
    out = _written(spark, delete_first_booking_of(_docs(spark, folder)), "bookings-deleted")
    return out.select("booking_id")


def run_doc_update_one(spark: SparkSession, folder: str) -> DataFrame:
    out = _written(spark, set_notes_of_first_booking(_docs(spark, folder)), "bookings-updated")
    return out.select("booking_id", "notes")


def run_doc_update_array(spark: SparkSession, folder: str) -> DataFrame:
    out = _written(spark, rename_facility_at_hotel(_docs(spark, folder)), "bookings-renamed")
    return out.select("booking_id", F.col("room.facilities").alias("facilities"))


def overbooked_nights(docs: DataFrame) -> DataFrame:
    """Nights for which a room is booked more than once, with the bookings.  A
    booking takes the nights from its first day up to, not including, its last."""
    nights = docs.where("room.room_id IS NOT NULL AND end_date > start_date").select(
        "room.room_id", "booking_id", F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("night")
    )
    return (
        nights.groupBy("room_id", "night")
        .agg(F.count("booking_id").alias("bookings"), F.array_sort(F.collect_list("booking_id")).alias("booking_ids"))
        .where("bookings > 1")
    )


OVERBOOKED_NIGHTS_SQL = """
WITH nights AS (
    SELECT room.room_id AS room_id, booking_id,
           CAST(unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
    FROM hotel_bookings WHERE room.room_id IS NOT NULL
)
SELECT room_id, night, count(*) AS bookings, list(booking_id ORDER BY booking_id) AS booking_ids
FROM nights GROUP BY room_id, night HAVING count(*) > 1
"""


def room_free_periods(docs: DataFrame) -> DataFrame:
    """Periods in which a booked room is free, each as long as possible, between
    the first and the last night that any booking takes.

    A room's bookings are first reduced to one a day, the longest that begins
    then, so however often a room is booked, its sequence is no longer than the
    calendar."""
    takes = F.col("end_date") > F.col("start_date")
    stays = docs.where("room.room_id IS NOT NULL").select(
        "room.room_id", "room.capacity", F.when(takes, F.col("start_date")).alias("start"), F.when(takes, F.col("end_date")).alias("end")
    )
    calendar = docs.where(takes).agg(F.min("start_date").alias("first"), F.max("end_date").alias("last"))
    rooms = stays.groupBy("room_id").agg(F.max("capacity").alias("capacity"), F.count("start").alias("taken")).where("taken > 0")
    # the end of the calendar closes each room's last free period
    closing = rooms.crossJoin(F.broadcast(calendar)).select("room_id", F.col("last").alias("start"), F.col("last").alias("end"))
    starts = stays.where("start IS NOT NULL").groupBy("room_id", "start").agg(F.max("end").alias("end")).unionByName(closing)
    before = Window.partitionBy("room_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return (
        starts.withColumn("free_from", F.max("end").over(before))
        .crossJoin(F.broadcast(calendar))  # one row
        .withColumn("free_from", F.coalesce("free_from", "first"))
        .where("free_from < start")
        .join(rooms, "room_id")
        .select("room_id", "free_from", F.col("start").alias("free_to"), F.date_diff("start", "free_from").cast("long").alias("nights"), "capacity")
    )


ROOM_FREE_PERIODS_SQL = """
WITH stays AS (SELECT room.room_id AS room_id, start_date, end_date FROM hotel_bookings WHERE end_date > start_date),
calendar AS (
    SELECT CAST(unnest(generate_series(min(start_date), max(end_date) - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM stays
),
taken AS (
    SELECT DISTINCT room_id, CAST(unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM stays
),
free AS (
    SELECT room_id, night, night - CAST(row_number() OVER (PARTITION BY room_id ORDER BY night) AS INT) AS run
    FROM (SELECT DISTINCT room_id FROM stays WHERE room_id IS NOT NULL) CROSS JOIN calendar
    ANTI JOIN taken USING (room_id, night)
),
capacities AS (SELECT room.room_id AS room_id, max(room.capacity) AS capacity FROM hotel_bookings GROUP BY 1)
SELECT room_id, min(night) AS free_from, max(night) + 1 AS free_to, count(*) AS nights, any_value(capacity) AS capacity
FROM free LEFT JOIN capacities USING (room_id) GROUP BY room_id, run
"""


def run_room_free_periods(spark: SparkSession, folder: str) -> DataFrame:
    return room_free_periods(_docs(spark, folder))


def run_overbooked_nights(spark: SparkSession, folder: str) -> DataFrame:
    return overbooked_nights(_docs(spark, folder))


def run_doc_group_count(spark: SparkSession, folder: str) -> DataFrame:
    return bookings_per_hotel(_docs(spark, folder))


def run_booking_command_script(spark: SparkSession, folder: str) -> DataFrame:
    result = run_command_script(_docs(spark, folder))
    edited = _written(spark, result.collection, "bookings-script")
    return bookings_per_hotel(edited)


# ------------------------------------------------------ reference SQL (DuckDB)

_FIRST_DELETED_SQL = (
    f"(SELECT min(booking_id) AS m FROM hotel_bookings WHERE primary_guest.name = '{DELETE_GUEST}')"
)

FIND_WITH_TV_AND_GUEST_SQL = f"""
SELECT booking_id FROM hotel_bookings
WHERE list_contains(room.facilities, '{ARRAY_MATCH}')
  AND len(list_filter(additional_guests, lambda g: g.name = '{FIND_GUEST}')) > 0
"""

DELETE_FIRST_BOOKING_SQL = f"""
SELECT booking_id FROM hotel_bookings h
WHERE NOT EXISTS (SELECT 1 FROM {_FIRST_DELETED_SQL} t WHERE t.m = h.booking_id)
"""

SET_NOTES_OF_FIRST_BOOKING_SQL = f"""
SELECT booking_id,
       CASE WHEN booking_id = (SELECT min(booking_id) FROM hotel_bookings
                               WHERE primary_guest.name = '{UPDATE_GUEST}')
            THEN '{UPDATE_NOTES}' ELSE notes END AS notes
FROM hotel_bookings
"""

RENAME_FACILITY_SQL = f"""
SELECT booking_id,
       CASE WHEN hotel_name = '{ARRAY_HOTEL}' AND list_contains(room.facilities, '{ARRAY_MATCH}')
            THEN list_transform(room.facilities,
                                lambda x: CASE WHEN x = '{ARRAY_MATCH}' THEN '{ARRAY_VALUE}' ELSE x END)
            ELSE room.facilities END AS facilities
FROM hotel_bookings
"""

BOOKINGS_PER_HOTEL_SQL = """
SELECT hotel_name, CAST(count(*) AS BIGINT) AS total_bookings FROM hotel_bookings GROUP BY hotel_name
"""

SCRIPT_BOOKINGS_PER_HOTEL_SQL = f"""
SELECT hotel_name, CAST(count(*) AS BIGINT) AS total_bookings FROM hotel_bookings h
WHERE NOT EXISTS (SELECT 1 FROM {_FIRST_DELETED_SQL} t WHERE t.m = h.booking_id)
GROUP BY hotel_name
"""
