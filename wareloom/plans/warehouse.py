"""Warehouse refresh: operational shop tables -> snowflake schema.

Tables (each a Parquet folder under the warehouse path):

* ``dim_date``       calendar 2023-01-01 .. 2026-12-31, ``yyyymmdd`` keys
* ``dim_category``, ``dim_breed``, ``dim_supplier``, ``dim_pet``,
  ``dim_product``    insert-only dimensions with surrogate keys
* ``dim_customer``   type 2 history of city and country over the extracts
* ``bridge_pet_tag`` unweighted pet/tag pairs
* ``fact_pet_sales`` grain (order, pet); ``fact_product_sales`` grain
  (order, product)

Every step is insert-only except the customer history, so a second run with
the same inputs adds nothing.  Surrogate keys of stored rows never move; new
rows are numbered above the stored maximum in natural-key order.  Facts take
the customer version current when they are first loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wareloom.functions import calendar as cal
from wareloom.operators.loading import (
    append_new,
    assign_key_ranges,
    assign_keys,
    broadcast_small,
    compare_rows,
    max_key,
    row_counts,
)
from wareloom.operators.scd import keep_stored_keys, scd2_history
from wareloom.plans.retail_load import OPERATIONAL_TABLES_SQL as _OLTP_SQL
from wareloom.plans.retail_load import read_operational
from wareloom.session import (
    complete_versions,
    cut_lineage,
    folder_names,
    is_parquet_table,
    latest_version,
    next_version,
    run_concurrently,
    work_tables,
)

WAREHOUSE_TABLES = (
    "dim_date",
    "dim_category",
    "dim_breed",
    "dim_supplier",
    "dim_pet",
    "dim_product",
    "bridge_pet_tag",
    "dim_customer",
    "fact_pet_sales",
    "fact_product_sales",
)

CALENDAR_START = "2023-01-01"
CALENDAR_END = "2026-12-31"
DEFAULT_RUN_DATE = "2027-01-01"

# The customer history is kept in parts by a hash of the email.  A refresh works
# out the parts with new or changed extracts and stores them as a new version.
CUSTOMER_PARTS = 16
CUSTOMER_EXTRACTS = "part int, extracts bigint, digest decimal(38,0), last_key bigint"
# Stored in one folder per order month.
FACTS = {"fact_pet_sales": "pet_sale_key", "fact_product_sales": "product_sale_key"}

SCHEMAS = {
    "dim_date": "date_key int, full_date date, day_of_month smallint, day_name string, "
    "week_of_year smallint, month_num smallint, month_name string, quarter smallint, "
    "year smallint, is_weekend boolean",
    "dim_category": "category_key bigint, category_name string, description string",
    "dim_breed": "breed_key bigint, breed_name string, category_key bigint",
    "dim_supplier": "supplier_key bigint, supplier_name string, country string",
    "dim_pet": "pet_key bigint, pet_code string, pet_name string, breed_key bigint, "
    "gender string, age_months int",
    "dim_product": "product_key bigint, product_code string, product_name string, "
    "category_key bigint, supplier_key bigint, unit string",
    "bridge_pet_tag": "pet_key bigint, tag_name string",
    "dim_customer": "customer_key bigint, email string, first_name string, last_name string, "
    "city string, country string, valid_from date, valid_to date, is_current boolean",
    "fact_pet_sales": "pet_sale_key bigint, date_key int, pet_key bigint, customer_key bigint, "
    "breed_key bigint, order_code string, sale_price decimal(10,2), days_to_sell int, "
    "payment_method string, shipping_country string",
    "fact_product_sales": "product_sale_key bigint, date_key int, product_key bigint, "
    "customer_key bigint, supplier_key bigint, order_code string, quantity int, "
    "unit_price decimal(10,2), line_total decimal(12,2), payment_method string, "
    "shipping_country string",
}


CUSTOMER_HISTORY = SCHEMAS["dim_customer"] + ", opened_on date"


def customer_part(email: Column) -> Column:
    return F.pmod(F.xxhash64(email), F.lit(CUSTOMER_PARTS)).cast("int")


class Warehouse:
    """A warehouse folder: read tables, append rows, replace a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str) -> DataFrame:
        p = self.table_path(name)
        if name == "dim_customer":
            return self.customer_history().drop("opened_on")
        if is_parquet_table(self.spark, p):
            return self.spark.read.parquet(p).drop("month")
        return self.spark.createDataFrame([], SCHEMAS[name])

    def read_months(self, fact: str, months: list[int]) -> DataFrame:
        """The sales of some order months, read from their folders only."""
        p = self.table_path(fact)
        if not is_parquet_table(self.spark, p):
            return self.spark.createDataFrame([], SCHEMAS[fact])
        return self.spark.read.parquet(p).where(F.col("month").isin(months)).drop("month")

    def rows_by_month(self, fact: str) -> dict[int, int]:
        """Stored sales per order month, from the files' footers."""
        p = self.table_path(fact)
        if not is_parquet_table(self.spark, p):
            return {}
        return {r["month"]: r["count"] for r in self.spark.read.parquet(p).groupBy("month").count().collect()}

    def customer_history(self, parts: Sequence[int] | None = None) -> DataFrame:
        """The customer versions (of some parts) with the date of the extract that
        opened each, from the newest version of every part."""
        p = self.table_path("dim_customer")
        newest = {}
        for version in complete_versions(self.spark, p):
            for folder in folder_names(self.spark, version):
                if folder.startswith("part="):
                    newest[int(folder[5:])] = f"{version}/{folder}"
        paths = [path for part, path in newest.items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], CUSTOMER_HISTORY)
        return self.spark.read.schema(CUSTOMER_HISTORY).parquet(*paths)

    def has_customers(self) -> bool:
        return latest_version(self.spark, self.table_path("dim_customer")) is not None

    def append(self, name: str, rows: DataFrame) -> None:
        cols = [f.split(" ")[0] for f in _split_schema(SCHEMAS[name])]
        rows = rows.select(*cols)
        if name in FACTS:
            # large months are split over several files, small ones share a task
            by_month = rows.withColumn("month", F.floor(F.col("date_key") / 100).cast("int")).hint("rebalance", "month")
            by_month.write.option("compression", "zstd").mode("append").partitionBy("month").parquet(self.table_path(name))
        else:
            rows.write.option("compression", "zstd").mode("append").parquet(self.table_path(name))

    def last_keys(self) -> dict[str, int]:
        """The largest key of each sales fact."""
        return {fact: max_key(self.read(fact), key) for fact, key in FACTS.items()}

    def replace_customers(self, history: DataFrame) -> None:
        """Store the parts that ``history`` has as a new version.

        Files of other parts stay as they are, and earlier versions stay
        readable, so ``history`` may read from the table."""
        by_part = history.withColumn("part", customer_part(F.col("email"))).hint("rebalance", "part")
        by_part.write.option("compression", "zstd").mode("errorifexists").partitionBy("part").parquet(next_version(self.spark, self.table_path("dim_customer")))

    def customer_extracts(self) -> DataFrame:
        """What the stored history was worked out from: per part the number and a
        digest of its extracts, and the largest customer key given out."""
        stored = latest_version(self.spark, self.table_path("customer_extracts"))
        return self.spark.read.parquet(stored) if stored else self.spark.createDataFrame([], CUSTOMER_EXTRACTS)

    def counts(self) -> DataFrame:
        return row_counts({n: self.read(n) for n in WAREHOUSE_TABLES}, "table_name", "rows")


def _split_schema(schema: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
            continue
        depth += ch in "(<"
        depth -= ch in ")>"
        cur += ch
    out.append(cur.strip())
    return out


def calendar_rows(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` with the calendar columns."""
    days = spark.range(1).select(
        F.explode(cal.date_series(F.lit(start), F.lit(end))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        cal.date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        cal.day_name(d).alias("day_name"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.month(d).cast("smallint").alias("month_num"),
        cal.month_name(d).alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        cal.is_weekend(d).alias("is_weekend"),
    )


def _add_keyed(wh: Warehouse, name: str, rows: DataFrame, natural: list[str], key: str) -> None:
    """Insert-only dimension step: new natural keys get surrogate keys."""
    stored = wh.read(name)
    fresh = append_new(stored, rows, natural)
    wh.append(name, assign_keys(fresh, natural, key, max_key(stored, key)))


@work_tables()
def refresh_customers(wh: Warehouse, shoppers: DataFrame, through: str) -> None:
    """Bring the customer history up to the extracts dated on or before ``through``."""
    spark = wh.spark
    extracts = shoppers.filter(F.col("extract_date") <= F.lit(through).cast("date"))
    part = customer_part(F.col("email"))
    digest = F.sum(F.xxhash64(*extracts.columns).cast("decimal(38,0)"))
    seen = extracts.groupBy(part.alias("part")).agg(F.count("*").alias("extracts"), digest.alias("digest"))
    # one row for each part
    before = {r["part"]: r for r in wh.customer_extracts().collect()}
    now = {r["part"]: r for r in seen.collect()}
    same = lambda p: p in before and (before[p]["extracts"], before[p]["digest"]) == (now[p]["extracts"], now[p]["digest"])
    changed = [p for p in now if not same(p)]
    if not changed:
        return
    history = scd2_history(
        extracts.where(part.isin(changed)).drop("phone").dropDuplicates(["email", "extract_date"]),
        key="email",
        tracked=["city", "country"],
        carried=["first_name", "last_name"],
        snapshot_date="extract_date",
        first_valid_from="registered_at",
        opened="opened_on",
    )
    stored = wh.customer_history(changed)
    # a run that was stopped may have stored versions but not what they came from
    last_key = max(max_key(stored, "customer_key"), *(r["last_key"] for r in before.values()), 0)
    wh.replace_customers(keep_stored_keys(stored, history, "email", "customer_key", "opened_on", last_key))
    last_key = max(last_key, max_key(wh.customer_history(changed), "customer_key"))
    rows = [(p, r["extracts"], r["digest"], last_key) for p, r in (before | now).items()]
    spark.createDataFrame(rows, CUSTOMER_EXTRACTS).coalesce(1).write.parquet(next_version(spark, wh.table_path("customer_extracts")))


@work_tables()
def refresh(
    spark: SparkSession,
    oltp_path: str,
    shoppers: DataFrame,
    target: str,
    run_date: str = DEFAULT_RUN_DATE,
    extracts_through: str | None = None,
    orders_landed_before: str | None = None,
) -> DataFrame:
    """Build or extend the warehouse at ``target`` from the operational layer.

    ``shoppers`` are all customer extracts so far.  The customer history is
    worked out from those dated on or before ``extracts_through`` (default:
    the run date), so an extract that arrives late takes its place by date,
    and stored versions keep their keys.  ``orders_landed_before``
    limits the facts to orders that had landed by then, for replaying history.
    Steps run in dependency order; steps that do not depend on each other
    run as concurrent jobs.  Returns ``(table_name, rows)`` of the ten tables.
    """
    wh = Warehouse(spark, target)
    oltp = read_operational(spark, oltp_path)
    through = extracts_through or run_date

    def calendar() -> None:
        rows = calendar_rows(spark, CALENDAR_START, CALENDAR_END)
        wh.append("dim_date", append_new(wh.read("dim_date"), rows, ["date_key"]))

    def categories() -> None:
        _add_keyed(wh, "dim_category", oltp["category"], ["category_name"], "category_key")

    def suppliers() -> None:
        _add_keyed(
            wh, "dim_supplier", oltp["supplier"].select("supplier_name", "country"), ["supplier_name"], "supplier_key"
        )

    def breeds() -> None:
        rows = oltp["breed"].join(wh.read("dim_category"), "category_name").select("breed_name", "category_key")
        _add_keyed(wh, "dim_breed", rows, ["breed_name"], "breed_key")

    def products() -> None:
        rows = (
            oltp["product"]
            .join(wh.read("dim_category"), "category_name")
            .join(wh.read("dim_supplier"), "supplier_name")
            .select("product_code", "product_name", "category_key", "supplier_key", "unit")
        )
        _add_keyed(wh, "dim_product", rows, ["product_code"], "product_key")

    def pets() -> None:
        rows = (
            oltp["pet"]
            .join(wh.read("dim_breed"), "breed_name")
            .select("pet_code", "pet_name", "breed_key", "gender", "age_months")
        )
        _add_keyed(wh, "dim_pet", rows, ["pet_code"], "pet_key")

    def bridge() -> None:
        pairs = oltp["pet_tag"].join(wh.read("dim_pet"), "pet_code").select("pet_key", "tag_name").distinct()
        wh.append("bridge_pet_tag", append_new(wh.read("bridge_pet_tag"), pairs, ["pet_key", "tag_name"]))

    def known_orders() -> DataFrame:
        """The orders whose sales count, with what a sale takes from its order."""
        orders = oltp["order"]
        if orders_landed_before is not None:
            orders = orders.filter(F.col("landed_at") < F.lit(orders_landed_before).cast("timestamp_ntz"))
        current = wh.read("dim_customer").filter("is_current").select(
            F.col("email").alias("customer_email"), "customer_key"
        )
        return (
            orders.withColumn("order_date", F.to_date("order_date"))
            .select("order_code", "customer_email", "order_date", "payment_method", "shipping_country")
            # the calendar is bounded by construction (1,461 rows)
            .join(F.broadcast(wh.read("dim_date").select(F.col("full_date").alias("order_date"))), "order_date", "left_semi")
            .join(current, "customer_email")
            .withColumn("date_key", cal.date_key(F.col("order_date")))
            .drop("customer_email")
        )

    def add_sales(
        fact: str, orders: DataFrame, lines: DataFrame, item: str, item_key: str, sale: list, items: DataFrame | None = None
    ) -> None:
        """Append the sales that are not stored, one for each of ``lines`` in ``orders``.

        What ``items`` tell of each item is looked up again after the lines have moved.

        Orders whose items are all stored are left out by one row for each order, so
        lines move only once.  Sales are numbered by order and ``item``: each order
        gets as many keys as it has new lines, so only orders are sorted as a whole."""
        sizes_of = lambda sales, count, digest: sales.groupBy("order_code").agg(
            F.count(F.lit(1)).alias(count), F.bit_xor(F.xxhash64(item_key)).alias(digest)
        )
        stored = wh.read(fact)
        key = FACTS[fact]
        last_key = max_key(stored, key)
        sizes = orders.select("order_code").join(sizes_of(lines, "_lines", "_items"), "order_code")
        if last_key:
            held = sizes_of(stored, "_held", "_held_items")
            all_held = (F.col("_lines") == F.col("_held")) & (F.col("_items") == F.col("_held_items"))
            sizes = sizes.join(held, "order_code", "left").where(~F.coalesce(all_held, F.lit(False)))
            sizes = cut_lineage(sizes.select("order_code", "_lines", "_held"))
            if sizes.isEmpty():
                return
            partly = sizes.where("_held is not null").select("order_code")
            if not partly.isEmpty():
                partly = broadcast_small(partly)
                more = lines.join(partly, "order_code", "left_semi")
                more = cut_lineage(append_new(stored.join(partly, "order_code", "left_semi"), more, ["order_code", item_key]))
                lines = lines.join(partly, "order_code", "left_anti").unionByName(more)
                more_sizes = more.groupBy("order_code").agg(F.count(F.lit(1)).alias("_lines"))
                sizes = sizes.where("_held is null").drop("_held").unionByName(more_sizes)
        numbered = assign_key_ranges(sizes.select("order_code", "_lines"), "order_code", "_lines", "_first_key", last_key)
        place = F.row_number().over(Window.partitionBy("order_code").orderBy(item))
        if items is not None:
            lines = lines.drop(*[c for c in items.columns if c != item])
        sales = lines.join(numbered.select("order_code", "_first_key"), "order_code").join(orders, "order_code")
        sales = sales.withColumn(key, F.col("_first_key") + place - 1)
        wh.append(fact, (sales if items is None else sales.join(items, item)).select("*", *sale))

    def pet_facts(orders: DataFrame) -> None:
        lines = (
            oltp["order_pet"]
            .join(wh.read("dim_pet").select("pet_code", "pet_key", "breed_key"), "pet_code")
            .join(oltp["pet"].select("pet_code", "listed_at"), "pet_code")
        )
        days = cal.days_between(F.col("order_date"), F.col("listed_at")).alias("days_to_sell")
        add_sales("fact_pet_sales", orders, cut_lineage(lines), "pet_code", "pet_key", [days])

    def product_facts(orders: DataFrame) -> None:
        products = broadcast_small(wh.read("dim_product").select("product_code", "product_key", "supplier_key"))
        lines = oltp["order_product"].join(products, "product_code")
        total = (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("line_total")
        add_sales("fact_product_sales", orders, lines, "product_code", "product_key", [total], products)

    def facts() -> None:
        orders = cut_lineage(known_orders())
        run_concurrently(lambda: pet_facts(orders), lambda: product_facts(orders))

    run_concurrently(calendar, categories, suppliers, lambda: refresh_customers(wh, shoppers, through))
    run_concurrently(breeds, products)
    pets()
    run_concurrently(bridge, facts)
    return wh.counts()


def changed_months(wh: Warehouse, last_keys: dict[str, int]) -> DataFrame:
    """Order months to which sales were added since the facts ended at
    ``last_keys``: rows before, rows added and the amount added."""
    months = []
    for fact, amount in (("fact_pet_sales", "sale_price"), ("fact_product_sales", "line_total")):
        added = F.col(FACTS[fact]) > last_keys[fact]
        first = F.to_date(F.concat(F.floor(F.col("date_key") / 100).cast("string"), F.lit("01")), "yyyyMMdd")
        months.append(
            wh.read(fact)
            .groupBy(F.lit(fact.split("_")[1]).alias("fact"), first.alias("month"))
            .agg(
                F.count_if(~added).alias("rows_before"),
                F.count_if(added).alias("rows_added"),
                F.sum(F.when(added, F.col(amount))).cast("decimal(38,2)").alias("amount_added"),
            )
            .where("rows_added > 0")
        )
    return months[0].unionByName(months[1])


def rerun_audit(spark: SparkSession, oltp_path: str, shoppers: DataFrame, target: str) -> DataFrame:
    """Refresh a new warehouse below ``target`` twice with the same inputs; per
    table its rows after each run and how many rows only one of the two holds."""
    wh = Warehouse(spark, target)
    refresh(spark, oltp_path, shoppers, target)
    first = {name: cut_lineage(wh.read(name)) for name in WAREHOUSE_TABLES}
    refresh(spark, oltp_path, shoppers, target)
    audits = [
        compare_rows(before, wh.read(name)).select(F.lit(name).alias("table_name"), "rows_first", "rows_second", "rows_changed")
        for name, before in first.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def customers_after_refresh(wh: Warehouse, emails: DataFrame, last_pet_sale: int, last_product_sale: int) -> DataFrame:
    """For each ``email``: its versions, the current one's first day, and how
    many sales with which amount were stored after the given fact keys."""
    versions = wh.read("dim_customer").join(emails.select("email").distinct(), "email", "left_semi")
    pet = wh.read("fact_pet_sales").where(F.col("pet_sale_key") > last_pet_sale)
    product = wh.read("fact_product_sales").where(F.col("product_sale_key") > last_product_sale)
    sales = (
        pet.select("customer_key", F.col("sale_price").cast("decimal(12,2)").alias("amount"))
        .unionByName(product.select("customer_key", F.col("line_total").alias("amount")))
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount"))
    )
    return (
        versions.join(sales, "customer_key", "left")
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.max(F.when(F.col("is_current"), F.col("valid_from"))).alias("current_from"),
            F.coalesce(F.sum("sales"), F.lit(0)).alias("sales_added"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount_added"),
        )
    )


# ------------------------------------------------------ reference SQL (DuckDB)

def customer_history_sql(name: str, through: str) -> str:
    """The type 2 customer history over extracts dated up to ``through``."""
    return f"""
{name}_snap AS (
    SELECT * FROM shoppers WHERE extract_date <= DATE '{through}'
    QUALIFY row_number() OVER (PARTITION BY email, extract_date ORDER BY first_name) = 1
),
{name}_lined AS (
    SELECT *, lag(city) OVER w AS prev_city, lag(country) OVER w AS prev_country,
           row_number() OVER w AS rn
    FROM {name}_snap WINDOW w AS (PARTITION BY email ORDER BY extract_date)
),
{name}_opened AS (
    SELECT email, first_name, last_name, city, country, extract_date AS opened_on,
           CASE WHEN rn = 1 THEN CAST(registered_at AS DATE) ELSE extract_date END AS valid_from
    FROM {name}_lined
    WHERE rn = 1 OR city IS DISTINCT FROM prev_city OR country IS DISTINCT FROM prev_country
),
{name} AS (
    SELECT CAST(row_number() OVER (ORDER BY opened_on, email) AS BIGINT) AS customer_key,
           email, first_name, last_name, city, country, valid_from,
           CAST(lead(valid_from) OVER (PARTITION BY email ORDER BY opened_on) - 1 AS DATE) AS valid_to,
           lead(valid_from) OVER (PARTITION BY email ORDER BY opened_on) IS NULL AS is_current
    FROM {name}_opened
)
"""


_DATE_KEY_SQL = "CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER)"
_IN_CALENDAR_SQL = (
    f"CAST(o.order_date AS DATE) BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'"
)

WAREHOUSE_TABLES_SQL = _OLTP_SQL + f""",
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(day(d) AS SMALLINT) AS day_of_month, rpad(dayname(d), 9, ' ') AS day_name,
           CAST(weekofyear(d) AS SMALLINT) AS week_of_year, CAST(month(d) AS SMALLINT) AS month_num,
           rpad(monthname(d), 9, ' ') AS month_name, CAST(quarter(d) AS SMALLINT) AS quarter,
           CAST(year(d) AS SMALLINT) AS year, isodow(d) >= 6 AS is_weekend
    FROM (SELECT unnest(generate_series(TIMESTAMP '{CALENDAR_START}', TIMESTAMP '{CALENDAR_END}',
                                        INTERVAL 1 DAY)) AS d)
),
dim_category AS (
    SELECT CAST(row_number() OVER (ORDER BY category_name) AS BIGINT) AS category_key,
           category_name, description
    FROM category
),
dim_breed AS (
    SELECT CAST(row_number() OVER (ORDER BY b.breed_name) AS BIGINT) AS breed_key, b.breed_name,
           c.category_key
    FROM breed b JOIN dim_category c ON c.category_name = b.category_name
),
dim_supplier AS (
    SELECT CAST(row_number() OVER (ORDER BY supplier_name) AS BIGINT) AS supplier_key, supplier_name, country
    FROM supplier
),
dim_pet AS (
    SELECT CAST(row_number() OVER (ORDER BY p.pet_code) AS BIGINT) AS pet_key, p.pet_code, p.pet_name,
           b.breed_key, p.gender, p.age_months
    FROM pet p JOIN dim_breed b ON b.breed_name = p.breed_name
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY p.product_code) AS BIGINT) AS product_key, p.product_code,
           p.product_name, c.category_key, s.supplier_key, p.unit
    FROM product p
    JOIN dim_category c ON c.category_name = p.category_name
    JOIN dim_supplier s ON s.supplier_name = p.supplier_name
),
bridge_pet_tag AS (
    SELECT DISTINCT d.pet_key, t.tag_name FROM pet_tag t JOIN dim_pet d ON d.pet_code = t.pet_code
),
{customer_history_sql("dim_customer", DEFAULT_RUN_DATE)},
fact_pet_sales AS (
    SELECT CAST(row_number() OVER (ORDER BY op.order_code, op.pet_code) AS BIGINT) AS pet_sale_key,
           {_DATE_KEY_SQL} AS date_key, dp.pet_key, dc.customer_key, dp.breed_key, op.order_code,
           op.sale_price,
           CAST(datediff('day', CAST(p.listed_at AS DATE), CAST(o.order_date AS DATE)) AS INTEGER) AS days_to_sell,
           o.payment_method, o.shipping_country, op.pet_code
    FROM order_pet op
    JOIN "order" o ON o.order_code = op.order_code
    JOIN dim_pet dp ON dp.pet_code = op.pet_code
    JOIN pet p ON p.pet_code = op.pet_code
    JOIN dim_customer dc ON dc.email = o.customer_email AND dc.is_current
    WHERE {_IN_CALENDAR_SQL}
),
fact_product_sales AS (
    SELECT CAST(row_number() OVER (ORDER BY op.order_code, op.product_code) AS BIGINT) AS product_sale_key,
           {_DATE_KEY_SQL} AS date_key, dp.product_key, dc.customer_key, dp.supplier_key, op.order_code,
           op.quantity, op.unit_price, CAST(op.quantity * op.unit_price AS DECIMAL(12,2)) AS line_total,
           o.payment_method, o.shipping_country, op.product_code
    FROM order_product op
    JOIN "order" o ON o.order_code = op.order_code
    JOIN dim_product dp ON dp.product_code = op.product_code
    JOIN dim_customer dc ON dc.email = o.customer_email AND dc.is_current
    WHERE {_IN_CALENDAR_SQL}
)
"""


def _wh_sql(select: str) -> str:
    return "WITH " + WAREHOUSE_TABLES_SQL + "\n" + select


WAREHOUSE_ROW_COUNTS_SQL = _wh_sql(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in WAREHOUSE_TABLES
    )
)

DIMENSION_SQL = {
    "dim_category": _wh_sql("SELECT * FROM dim_category"),
    "dim_breed": _wh_sql("SELECT * FROM dim_breed"),
    "dim_supplier": _wh_sql("SELECT * FROM dim_supplier"),
    "dim_pet": _wh_sql("SELECT * FROM dim_pet"),
    "dim_product": _wh_sql("SELECT * FROM dim_product"),
    "bridge_pet_tag": _wh_sql("SELECT * FROM bridge_pet_tag"),
    "dim_customer_scd2": _wh_sql("SELECT * FROM dim_customer"),
    "fact_pet_sales": _wh_sql("SELECT * EXCLUDE (pet_code) FROM fact_pet_sales"),
    "fact_product_sales": _wh_sql("SELECT * EXCLUDE (product_code) FROM fact_product_sales"),
}
