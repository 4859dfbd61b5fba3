"""Everyday shop questions, one relational building block each.

Each job answers a small question over the raw tables, the operational
layer or the warehouse, and is built around one construct the larger
reports rely on: a projection, a filter, a join kind, an aggregate, the
share window, a sort, a union or a scalar function.  Every job has reference
SQL (``*_SQL`` in :data:`BLOCK_SQL`) for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wareloom.functions import calendar as cal
from wareloom.functions.numeric import div_round, money_sum
from wareloom.operators.scd import with_previous
from wareloom.plans import layers, visits
from wareloom.plans.gyms import WHOLE_VISIT_GYMS
from wareloom.plans.retail_load import OPERATIONAL_TABLES_SQL, read_operational
from wareloom.plans.warehouse import WAREHOUSE_TABLES_SQL, Warehouse
from wareloom.session import read_table

SOLD = ("delivered", "shipped", "processing")


def _oltp(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_operational(spark, layers.operational(spark, folder))


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, layers.warehouse_single(spark, folder))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return visits.stage(read_table(spark, folder, "gym_checkins"))


# ---------------------------------------------------------------- projections


def project_derive(spark: SparkSession, folder: str) -> DataFrame:
    """Product lines renamed to a common line shape with a derived total."""
    lines = _oltp(spark, folder)["order_product"]
    return lines.select(
        "order_code",
        F.col("product_code").alias("item_code"),
        F.lit("product").alias("line_type"),
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("line_total"),
    )


def filter_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of at least 100 that were delivered or not paid in cash; a
    NULL in any compared column drops the row."""
    o = read_table(spark, folder, "shop_orders")
    return o.filter(
        (F.col("total_amount") >= 100) & ((F.col("status") == "delivered") | (F.col("payment_method") != "cash"))
    ).select("order_code", "status", "payment_method", "total_amount")


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status counts as sold."""
    o = read_table(spark, folder, "shop_orders")
    return o.filter(F.col("status").isin(*SOLD)).select("order_code", "status")


def filter_null(spark: SparkSession, folder: str) -> DataFrame:
    """Customer extracts without a city."""
    s = read_table(spark, folder, "shoppers")
    return s.filter(F.col("city").isNull()).select("email", "extract_date", "country")


def null_safe_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts whose city or country differs from the customer's previous
    extract, NULL counting as a value."""
    s = (
        read_table(spark, folder, "shoppers")
        .dropDuplicates(["email", "extract_date"])
        .withColumn("_month", F.trunc("extract_date", "month"))
    )
    lined = with_previous(s, "email", "extract_date", "_month", ["city", "country"])
    moved = ~F.col("city").eqNullSafe(F.col("_prev_city")) | ~F.col("country").eqNullSafe(F.col("_prev_country"))
    return lined.filter(F.col("_has_prev") & moved).select(
        "email",
        "extract_date",
        F.col("_prev_city").alias("prev_city"),
        "city",
        F.col("_prev_country").alias("prev_country"),
        "country",
    )


def select_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (payment method, status) pairs as sent, dirty values included."""
    return read_table(spark, folder, "shop_orders").select("payment_method", "status").distinct()


# ----------------------------------------------------------------------- joins


def join_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Pet sales with the pet's surrogate key; sales of unknown pets drop."""
    op = _oltp(spark, folder)["order_pet"]
    return op.join(_wh(spark, folder).read("dim_pet").select("pet_code", "pet_key"), "pet_code").select(
        "order_code", "pet_code", "pet_key"
    )


def join_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Pet sales flattened through date, pet, breed and category."""
    wh = _wh(spark, folder)
    return (
        wh.read("fact_pet_sales")
        .join(F.broadcast(wh.read("dim_date").select("date_key", "full_date")), "date_key")
        .join(wh.read("dim_pet").select("pet_key", "pet_code"), "pet_key")
        .join(wh.read("dim_breed").select("breed_key", "breed_name", "category_key"), "breed_key")
        .join(wh.read("dim_category").select("category_key", "category_name"), "category_key")
        .select("order_code", "full_date", "pet_code", "breed_name", "category_name", "sale_price")
    )


def join_left_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every category with its number of products, 0 when it has none."""
    t = _oltp(spark, folder)
    per = t["product"].groupBy("category_name").agg(F.count(F.lit(1)).alias("products"))
    return t["category"].join(per, "category_name", "left").select(
        "category_name", F.coalesce("products", F.lit(0)).cast("long").alias("products")
    )


def join_preaggregated(spark: SparkSession, folder: str) -> DataFrame:
    """Every current customer version with pet and product spend, each
    aggregated before the join on the version key."""
    wh = _wh(spark, folder)
    pet = wh.read("fact_pet_sales").groupBy("customer_key").agg(money_sum("sale_price").alias("_pet"))
    product = wh.read("fact_product_sales").groupBy("customer_key").agg(money_sum("line_total").alias("_product"))
    cur = wh.read("dim_customer").filter("is_current").select("customer_key", "email")
    return (
        cur.join(pet, "customer_key", "left")
        .join(product, "customer_key", "left")
        .select(
            "email",
            F.coalesce("_pet", F.lit(0)).cast("decimal(38,2)").alias("pet_revenue"),
            F.coalesce("_product", F.lit(0)).cast("decimal(38,2)").alias("product_revenue"),
        )
    )


def join_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the customer's current version."""
    orders = _oltp(spark, folder)["order"]
    cur = _wh(spark, folder).read("dim_customer").filter("is_current").select(
        F.col("email").alias("customer_email"), "customer_key", "city"
    )
    return orders.join(cur, "customer_email").select("order_code", "customer_key", "city")


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded pets that no order line sells."""
    t = _oltp(spark, folder)
    return t["pet"].join(t["order_pet"].select("pet_code"), "pet_code", "left_anti").select("pet_code", "status")


def join_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins of known members whose name is not written "last first":
    an equi-join on the personal code with a residual condition, each
    check-in once."""
    raw = read_table(spark, folder, "gym_checkins")
    m = read_table(spark, folder, "gym_members").select(
        F.col("personal_code").alias("_pc"), F.col("last_name").alias("_l"), F.col("first_name").alias("_f")
    )
    cond = (raw["personal_code"] == m["_pc"]) & (
        raw["visitor_name"] != F.concat(m["_l"], F.lit(" "), m["_f"])
    )
    return raw.join(m, cond, "left_semi").select("v_id")


def join_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Pet sales expanded to one row per tag of the pet."""
    wh = _wh(spark, folder)
    return wh.read("fact_pet_sales").join(wh.read("bridge_pet_tag"), "pet_key").select(
        "order_code", "pet_key", "tag_name", "sale_price"
    )


# ------------------------------------------------------------------ aggregates


def agg_count_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment method: orders, orders with a country, and their total."""
    o = read_table(spark, folder, "shop_orders")
    return o.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipping_country").alias("with_country"),
        money_sum("total_amount").alias("total"),
    )


def agg_avg_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Per breed: loaded pets and their average listed price."""
    g = _oltp(spark, folder)["pet"].groupBy("breed_name").agg(
        F.count(F.lit(1)).alias("pets"), F.sum("price").alias("_sum")
    )
    return g.select("breed_name", "pets", div_round(F.col("_sum"), F.col("pets"), 2).alias("avg_price"))


def agg_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per gym: earliest in time and latest out time, in seconds."""
    return _staged(spark, folder).groupBy("gym_code").agg(
        F.min("t_in").alias("earliest_in"), F.max("t_out").alias("latest_out")
    )


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: product lines, distinct orders and distinct products."""
    t = _oltp(spark, folder)
    lines = t["order_product"].join(t["product"].select("product_code", "supplier_name"), "product_code")
    return lines.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_code").alias("orders"),
        F.count_distinct("product_code").alias("products"),
    )


def agg_conditional(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per month and status as a cross tab; empty cells are 0."""
    o = _oltp(spark, folder)["order"]
    statuses = ("placed", "processing", "shipped", "delivered", "cancelled")
    return o.groupBy(cal.month_start(F.col("order_date")).alias("month")).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in statuses]
    )


def agg_having(spark: SparkSession, folder: str) -> DataFrame:
    """Members with more than two check-in rows on one day."""
    g = _staged(spark, folder).groupBy("personal_code", "visit_date").agg(F.count(F.lit(1)).alias("rows"))
    return g.filter(F.col("rows") > 2)


# ----------------------------------------------------------------- window share


def window_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment method's share of its shipping country's order value."""
    o = _oltp(spark, folder)["order"]
    g = o.groupBy("shipping_country", "payment_method").agg(money_sum("total_amount").alias("total"))
    country_total = F.sum("total").over(Window.partitionBy("shipping_country"))
    return g.select(
        "shipping_country",
        "payment_method",
        "total",
        div_round(F.col("total") * 100, country_total, 1).alias("pct_of_country"),
    )


# ----------------------------------------------------------------------- sorts


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orders newest first, then by code."""
    o = _oltp(spark, folder)["order"]
    return o.select("order_code", "order_date").orderBy(F.col("order_date").desc(), F.col("order_code").asc())


def sort_nulls_last(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by shipping country descending with missing countries last."""
    o = _oltp(spark, folder)["order"]
    return o.select("order_code", "shipping_country").orderBy(
        F.col("shipping_country").desc_nulls_last(), F.col("order_code").asc()
    )


def top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most expensive loaded pets, ties by code."""
    p = _oltp(spark, folder)["pet"]
    return p.select("pet_code", "price").orderBy(F.col("price").desc(), F.col("pet_code").asc()).limit(k)


# ----------------------------------------------------------------------- union


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Pet sale rows as they are, followed by product revenue aggregated per
    order, in one bag."""
    t = _oltp(spark, folder)
    pets = t["order_pet"].select("order_code", F.lit("pet").alias("kind"), F.col("sale_price").cast("decimal(38,2)").alias("amount"))
    products = (
        t["order_product"]
        .groupBy("order_code")
        .agg(money_sum(F.col("quantity") * F.col("unit_price")).alias("amount"))
        .select("order_code", F.lit("product").alias("kind"), "amount")
    )
    return pets.unionByName(products)


# ------------------------------------------------------------ scalar functions


def string_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Customer full names; NULL when a part is NULL."""
    c = _oltp(spark, folder)["customer"]
    return c.select("email", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"))


def date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the yyyymmdd key of their date."""
    o = _oltp(spark, folder)["order"]
    return o.select("order_code", cal.date_key(F.col("order_date")).alias("date_key"))


def _order_days(spark: SparkSession, folder: str) -> DataFrame:
    return _oltp(spark, folder)["order"].select(F.to_date("order_date").alias("day")).distinct()


def date_names(spark: SparkSession, folder: str) -> DataFrame:
    """Day and month names, blank-padded to nine characters, of order days."""
    d = F.col("day")
    return _order_days(spark, folder).select("day", cal.day_name(d).alias("day_name"), cal.month_name(d).alias("month_name"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Day, ISO week, month, quarter, year and ISO weekday of order days."""
    d = F.col("day")
    return _order_days(spark, folder).select(
        "day",
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("iso_week"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        cal.iso_day_of_week(d).alias("iso_day_of_week"),
    )


def date_trunc_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the first day of their month."""
    o = _oltp(spark, folder)["order"]
    return o.select("order_code", cal.month_start(F.col("order_date")).alias("month"))


def date_diff_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from listing to sale per pet sale; negative when sold first."""
    t = _oltp(spark, folder)
    j = t["order_pet"].join(t["order"].select("order_code", "order_date"), "order_code").join(
        t["pet"].select("pet_code", "listed_at"), "pet_code"
    )
    return j.select("order_code", "pet_code", cal.days_between(F.col("order_date"), F.col("listed_at")).alias("days"))


def time_diff_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of each whole visit with both times, rounded half away from zero."""
    s = _staged(spark, folder).filter(F.col("t_in").isNotNull() & F.col("t_out").isNotNull())
    return s.select("v_id", visits.duration_minutes(F.col("t_in"), F.col("t_out")).alias("minutes"))


def decimal_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Exact money arithmetic per product line: total, price with 25% added
    (rounded to cents) and the total split over two payments."""
    lines = _oltp(spark, folder)["order_product"]
    total = F.col("quantity") * F.col("unit_price")
    return lines.select(
        "order_code",
        "product_code",
        total.cast("decimal(38,2)").alias("line_total"),
        F.round(F.col("unit_price") * F.lit(1.25).cast("decimal(3,2)"), 2).cast("decimal(38,2)").alias("marked_up"),
        div_round(total, F.lit(2), 2).alias("half"),
    )


def coalesce_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its pet revenue, 0 when it sold no pet."""
    t = _oltp(spark, folder)
    per = t["order_pet"].groupBy("order_code").agg(money_sum("sale_price").alias("_s"))
    return t["order"].join(per, "order_code", "left").select(
        "order_code", F.coalesce("_s", F.lit(0)).cast("decimal(38,2)").alias("pet_revenue")
    )


def case_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Part of day of every staged check-in with an in time."""
    s = _staged(spark, folder).filter(F.col("t_in").isNotNull())
    return s.select("v_id", visits.day_part(F.col("t_in")).alias("day_part"))


def type_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Activity dates parsed from MM/dd/yyyy text (NULL when invalid), with
    their yyyymmdd key as an int and year as a small int."""
    from wareloom.plans.photos import parse_us_date

    a = read_table(spark, folder, "net_activity").select("activity_id", parse_us_date(F.col("dt")).alias("day"))
    return a.select(
        "activity_id",
        "day",
        cal.date_key(F.col("day")).alias("day_key"),
        F.year("day").cast("smallint").alias("year"),
    )


def date_offset(spark: SparkSession, folder: str, run_date: str = "2027-01-01") -> DataFrame:
    """Customer versions closed so far: the day before each new version and
    the day before the run date, as the history closes them."""
    dim = Warehouse(spark, layers.customer_history(spark, folder)).read("dim_customer")
    return dim.select(
        "email",
        "valid_from",
        F.date_sub(F.col("valid_from"), 1).alias("day_before"),
        F.date_sub(F.lit(run_date).cast("date"), 1).alias("run_day_before"),
    )


# ------------------------------------------------------ reference SQL (DuckDB)


def _o(select: str) -> str:
    return "WITH " + OPERATIONAL_TABLES_SQL + "\n" + select


def _w(select: str) -> str:
    return "WITH " + WAREHOUSE_TABLES_SQL + "\n" + select


_STAGED_SQL = """(
    SELECT *,
        CASE WHEN time_in IS NOT NULL THEN TRY_CAST(split_part(time_in, ':', 1) AS INTEGER) * 3600
             + TRY_CAST(split_part(time_in, ':', 2) AS INTEGER) * 60 END AS t_in,
        CASE WHEN time_out IS NOT NULL THEN TRY_CAST(split_part(time_out, ':', 1) AS INTEGER) * 3600
             + TRY_CAST(split_part(time_out, ':', 2) AS INTEGER) * 60 END AS t_out
    FROM gym_checkins
    WHERE visit_date IS NOT NULL
      AND (time_in IS NULL OR regexp_full_match(time_in, '([01]?[0-9]|2[0-3]):[0-5][0-9]'))
      AND (time_out IS NULL OR regexp_full_match(time_out, '([01]?[0-9]|2[0-3]):[0-5][0-9]'))
      AND NOT (coalesce(gym_code LIKE 'TS-%' AND gym_code IN ({whole}), false) AND time_in IS NULL)
)""".format(whole=", ".join(f"'{g}'" for g in WHOLE_VISIT_GYMS))

_HALF_UP_2 = "CAST(CAST(sign({n}) * ((2 * abs(CAST(({n}) * 100 AS HUGEINT)) + {d}) // (2 * {d})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"

BLOCK_SQL = {
    "project_derive": _o(
        "SELECT order_code, product_code AS item_code, 'product' AS line_type, quantity, unit_price, "
        "CAST(quantity * unit_price AS DECIMAL(12,2)) AS line_total FROM order_product"
    ),
    "filter_boolean": "SELECT order_code, status, payment_method, total_amount FROM shop_orders "
    "WHERE total_amount >= 100 AND (status = 'delivered' OR payment_method <> 'cash')",
    "filter_in_list": "SELECT order_code, status FROM shop_orders WHERE status IN ('delivered', 'shipped', 'processing')",
    "filter_null": "SELECT email, extract_date, country FROM shoppers WHERE city IS NULL",
    "null_safe_compare": """
SELECT email, extract_date, prev_city, city, prev_country, country FROM (
    SELECT email, extract_date, city, country,
           lag(city) OVER w AS prev_city, lag(country) OVER w AS prev_country, lag(extract_date) OVER w AS prev
    FROM (SELECT * FROM shoppers QUALIFY row_number() OVER (PARTITION BY email, extract_date ORDER BY first_name) = 1)
    WINDOW w AS (PARTITION BY email ORDER BY extract_date)
) WHERE prev IS NOT NULL AND (city IS DISTINCT FROM prev_city OR country IS DISTINCT FROM prev_country)
""",
    "select_distinct": "SELECT DISTINCT payment_method, status FROM shop_orders",
    "join_key_lookup": _w("SELECT op.order_code, op.pet_code, d.pet_key FROM order_pet op JOIN dim_pet d ON d.pet_code = op.pet_code"),
    "join_snowflake": _w(
        "SELECT f.order_code, d.full_date, p.pet_code, b.breed_name, c.category_name, f.sale_price "
        "FROM fact_pet_sales f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_pet p ON p.pet_key = f.pet_key "
        "JOIN dim_breed b ON b.breed_key = f.breed_key JOIN dim_category c ON c.category_key = b.category_key"
    ),
    "join_left_outer": _o(
        "SELECT c.category_name, CAST(count(p.product_code) AS BIGINT) AS products "
        "FROM category c LEFT JOIN product p ON p.category_name = c.category_name GROUP BY c.category_name"
    ),
    "join_preaggregated": _w(
        "SELECT c.email, CAST(coalesce(p.s, 0) AS DECIMAL(38,2)) AS pet_revenue, "
        "CAST(coalesce(q.s, 0) AS DECIMAL(38,2)) AS product_revenue FROM dim_customer c "
        "LEFT JOIN (SELECT customer_key, sum(sale_price) s FROM fact_pet_sales GROUP BY 1) p ON p.customer_key = c.customer_key "
        "LEFT JOIN (SELECT customer_key, sum(line_total) s FROM fact_product_sales GROUP BY 1) q ON q.customer_key = c.customer_key "
        "WHERE c.is_current"
    ),
    "join_current_version": _w(
        "SELECT o.order_code, c.customer_key, c.city FROM \"order\" o "
        "JOIN dim_customer c ON c.email = o.customer_email AND c.is_current"
    ),
    "join_anti": _o("SELECT pet_code, status FROM pet WHERE pet_code NOT IN (SELECT pet_code FROM order_pet)"),
    "join_semi": "SELECT v_id FROM gym_checkins g WHERE EXISTS (SELECT 1 FROM gym_members m "
    "WHERE m.personal_code = g.personal_code AND g.visitor_name <> m.last_name || ' ' || m.first_name)",
    "join_bridge": _w(
        "SELECT f.order_code, f.pet_key, t.tag_name, f.sale_price FROM fact_pet_sales f JOIN bridge_pet_tag t ON t.pet_key = f.pet_key"
    ),
    "agg_count_sum": "SELECT payment_method, CAST(count(*) AS BIGINT) AS orders, CAST(count(shipping_country) AS BIGINT) AS with_country, "
    "CAST(sum(total_amount) AS DECIMAL(38,2)) AS total FROM shop_orders GROUP BY payment_method",
    "agg_avg_rounded": _o(
        "SELECT breed_name, CAST(count(*) AS BIGINT) AS pets, "
        + _HALF_UP_2.format(n="sum(price)", d="count(*)")
        + " AS avg_price FROM pet GROUP BY breed_name"
    ),
    "agg_min_max": f"SELECT gym_code, min(t_in) AS earliest_in, max(t_out) AS latest_out FROM {_STAGED_SQL} GROUP BY gym_code",
    "agg_count_distinct": _o(
        "SELECT p.supplier_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT op.order_code) AS BIGINT) AS orders, "
        "CAST(count(DISTINCT op.product_code) AS BIGINT) AS products FROM order_product op "
        "JOIN product p ON p.product_code = op.product_code GROUP BY p.supplier_name"
    ),
    "agg_conditional": _o(
        "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, "
        + ", ".join(
            f"CAST(count(*) FILTER (WHERE status = '{s}') AS BIGINT) AS {s}"
            for s in ("placed", "processing", "shipped", "delivered", "cancelled")
        )
        + ' FROM "order" GROUP BY 1'
    ),
    "agg_having": f"SELECT personal_code, visit_date, CAST(count(*) AS BIGINT) AS rows FROM {_STAGED_SQL} "
    "GROUP BY personal_code, visit_date HAVING count(*) > 2",
    "window_share": _o(
        """
SELECT shipping_country, payment_method, total,
       CASE WHEN country_total <> 0 THEN CAST(CAST(sign(total) * ((2 * abs(CAST(total * 100000 AS HUGEINT))
            + CAST(country_total * 100 AS HUGEINT)) // (2 * CAST(country_total * 100 AS HUGEINT))) AS DECIMAL(38,0))
            * 0.1 AS DECIMAL(38,1)) END AS pct_of_country
FROM (SELECT *, sum(total) OVER (PARTITION BY shipping_country) AS country_total FROM (
    SELECT shipping_country, payment_method, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total
    FROM "order" GROUP BY shipping_country, payment_method))
"""
    ),
    "sort_multi_key": _o('SELECT order_code, order_date FROM "order" ORDER BY order_date DESC, order_code'),
    "sort_nulls_last": _o('SELECT order_code, shipping_country FROM "order" ORDER BY shipping_country DESC NULLS LAST, order_code'),
    "top_k": _o("SELECT pet_code, price FROM pet ORDER BY price DESC, pet_code LIMIT 10"),
    "union_all": _o(
        "SELECT order_code, 'pet' AS kind, CAST(sale_price AS DECIMAL(38,2)) AS amount FROM order_pet UNION ALL "
        "SELECT order_code, 'product', CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) FROM order_product GROUP BY order_code"
    ),
    "string_concat": _o("SELECT email, first_name || ' ' || last_name AS full_name FROM customer"),
    "date_key": _o("SELECT order_code, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key FROM \"order\""),
    "date_names": _o(
        "SELECT day, rpad(dayname(day), 9, ' ') AS day_name, rpad(monthname(day), 9, ' ') AS month_name "
        'FROM (SELECT DISTINCT CAST(order_date AS DATE) AS day FROM "order")'
    ),
    "date_parts": _o(
        "SELECT day, CAST(day(day) AS INTEGER) AS day_of_month, CAST(weekofyear(day) AS INTEGER) AS iso_week, "
        "CAST(month(day) AS INTEGER) AS month, CAST(quarter(day) AS INTEGER) AS quarter, CAST(year(day) AS INTEGER) AS year, "
        "CAST(isodow(day) AS INTEGER) AS iso_day_of_week "
        'FROM (SELECT DISTINCT CAST(order_date AS DATE) AS day FROM "order")'
    ),
    "date_trunc_month": _o('SELECT order_code, CAST(date_trunc(\'month\', order_date) AS DATE) AS month FROM "order"'),
    "date_diff_days": _o(
        "SELECT op.order_code, op.pet_code, CAST(datediff('day', CAST(p.listed_at AS DATE), CAST(o.order_date AS DATE)) AS INTEGER) AS days "
        'FROM order_pet op JOIN "order" o ON o.order_code = op.order_code JOIN pet p ON p.pet_code = op.pet_code'
    ),
    "time_diff_minutes": f"SELECT v_id, CAST(round((t_out - t_in) / 60.0) AS INTEGER) AS minutes FROM {_STAGED_SQL} "
    "WHERE t_in IS NOT NULL AND t_out IS NOT NULL",
    "decimal_arithmetic": _o(
        "SELECT order_code, product_code, CAST(quantity * unit_price AS DECIMAL(38,2)) AS line_total, "
        "CAST(round(unit_price * CAST(1.25 AS DECIMAL(3,2)), 2) AS DECIMAL(38,2)) AS marked_up, "
        + _HALF_UP_2.format(n="quantity * unit_price", d="2")
        + " AS half FROM order_product"
    ),
    "coalesce_zero": _o(
        "SELECT o.order_code, CAST(coalesce(s.s, 0) AS DECIMAL(38,2)) AS pet_revenue FROM \"order\" o "
        "LEFT JOIN (SELECT order_code, sum(sale_price) AS s FROM order_pet GROUP BY order_code) s ON s.order_code = o.order_code"
    ),
    "case_bucket": f"SELECT v_id, CASE WHEN t_in <= {visits.MORNING_UNTIL} THEN 'Morning' WHEN t_in <= {visits.DAY_UNTIL} "
    f"THEN 'Day' ELSE 'Evening' END AS day_part FROM {_STAGED_SQL} WHERE t_in IS NOT NULL",
    "type_casts": """
SELECT activity_id, day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS day_key, CAST(year(day) AS SMALLINT) AS year
FROM (SELECT activity_id, CASE WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                               THEN CAST(try_strptime(dt, '%m/%d/%Y') AS DATE) END AS day FROM net_activity)
""",
    "date_offset": _w(
        "SELECT email, valid_from, CAST(valid_from - 1 AS DATE) AS day_before, DATE '2026-12-31' AS run_day_before FROM dim_customer"
    ),
}
