"""Shop load: raw exports -> ten typed operational tables plus a quarantine.

Raw inputs (one table each): ``breeds``, ``products``, ``pets``,
``shoppers``, ``shop_orders``, ``order_lines``.

Operational tables written: ``category``, ``breed``, ``supplier``,
``product``, ``pet``, ``pet_tag``, ``customer``, ``order``, ``order_pet``,
``order_product``.

A raw row loads only when it passes every rule: required columns present,
coded values in their domains, money / ages / stock not negative, product
quantities positive, pet names of at most 100 characters, and every
reference naming a row that itself loaded.  Comparisons are exact (case and
spaces count).  Rows that break a rule are listed in the quarantine with each
rule they break; among valid rows one row per key loads (pets by earliest
``listed_at`` then price, orders by earliest ``landed_at``, lines by quantity
then price, customers from their earliest extract).

The load is rerunnable: stored rows win and only unseen keys are appended, so
running it twice on the same input changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.operators.loading import broadcast_small, insert_if_absent, keep_first, keep_first_of_repeated, row_counts
from wareloom.session import (
    fresh_path,
    is_parquet_table,
    latest_version,
    next_version,
    read_table,
    remove_path,
    run_concurrently,
    work_tables,
)

SOURCE_TABLES = ("breeds", "products", "pets", "shoppers", "shop_orders", "order_lines")
OPERATIONAL_TABLES = (
    "category",
    "breed",
    "supplier",
    "product",
    "pet",
    "pet_tag",
    "customer",
    "order",
    "order_pet",
    "order_product",
)

# Allowed coded values; comparisons are exact.
GENDERS = ("M", "F")
PET_STATUSES = ("available", "pending", "sold")
ORDER_STATUSES = ("placed", "processing", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("card", "paypal", "bank_transfer", "cash")
MAX_PET_NAME = 100

# Natural key of each operational table.
KEYS = {
    "category": ["category_name"],
    "breed": ["breed_name"],
    "supplier": ["supplier_name"],
    "product": ["product_code"],
    "pet": ["pet_code"],
    "pet_tag": ["pet_code", "tag_name"],
    "customer": ["email"],
    "order": ["order_code"],
    "order_pet": ["order_code", "pet_code"],
    "order_product": ["order_code", "product_code"],
}

# Which valid row stays per key.
FIRST_BY = {
    "category": ["category_name"],
    "breed": ["breed_name"],
    "supplier": ["supplier_name"],
    "product": ["product_code"],
    "pet": ["listed_at", "price"],
    "pet_tag": ["pet_code"],
    "customer": ["extract_date"],
    "order": ["landed_at"],
    "order_line": ["quantity", "unit_price"],
}


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in SOURCE_TABLES}


def _rules(*pairs: tuple[str, Column]) -> Column:
    """Array of the names of broken rules; ``cond`` is True when broken."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs]
    return F.array_distinct(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def _any_null(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _negative(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols])


def _missing_parent(df: DataFrame, ref: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Mark rows whose non-null ``ref`` names no row of ``parent``."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(keys, df[ref] == keys["_pk"], "left").drop("_pk")
    return joined.withColumn(flag, F.col(ref).isNotNull() & F.col("_hit").isNull()).drop("_hit")


def _unknown_parent(df: DataFrame, refs: list[str], known: DataFrame, flag: str, freeze: Callable) -> DataFrame:
    """Mark rows whose ``refs`` name no row of ``known`` (same column names).

    For references that repeat and mostly hold: their distinct values are looked
    up, and only the unknown ones meet the rows, which need not move for that."""
    unknown = freeze(flag, df.select(*refs).dropna().distinct().join(known.select(*refs), refs, "left_anti"))
    marked = df.join(broadcast_small(unknown.withColumn(flag, F.lit(True))), refs, "left")
    return marked.withColumn(flag, F.coalesce(flag, F.lit(False))).select(*df.columns, flag)


def broken_order_rules(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` with the names of the rules each row breaks in ``_broken``;
    ``customers`` holds the known emails."""
    return _order_rules(_missing_parent(orders, "customer_email", customers, "email", "_no_cust"))


def _order_rules(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "_broken",
        _rules(
            (
                "not_null",
                _any_null(
                    "order_code", "customer_email", "order_date", "status", "payment_method", "total_amount", "landed_at"
                ),
            ),
            ("domain", ~F.col("status").isin(*ORDER_STATUSES) | ~F.col("payment_method").isin(*PAYMENT_METHODS)),
            ("range", _negative("total_amount")),
            ("reference", F.col("_no_cust")),
        ),
    )


@dataclass
class RetailLoad:
    """The staged result of one load: rows to store and rows set aside."""

    tables: dict[str, DataFrame]
    rejects: DataFrame


def _same(*args):
    return args[-1]


def stage(
    src: dict[str, DataFrame],
    keep: Callable[[str, DataFrame], DataFrame] = _same,
    freeze: Callable[[str, DataFrame], DataFrame] = _same,
) -> RetailLoad:
    """Validate the raw tables and derive the ten operational tables.

    Parents come first.  ``keep(name, rows)`` receives each operational
    table as soon as it is derived and returns what its children validate
    their references against (the stored table, in :func:`load`);
    ``freeze(name, rows)`` receives what several steps read, above all each raw
    table annotated with its broken rules, and returns a materialized copy, so
    the validation runs once for both the quarantine and the loaded rows.  With
    the defaults nothing is written.
    """
    breeds, products, pets = src["breeds"], src["products"], src["pets"]
    shoppers, orders, lines = src["shoppers"], src["shop_orders"], src["order_lines"]
    reject_parts: list[DataFrame] = []

    # categories come from the breed catalog; every branch below needs them
    category = keep(
        "category",
        breeds.groupBy("category_name").agg(F.min("category_description").alias("description")),
    )

    def pets_branch():
        # breeds, then the pets that name them
        breed = keep_first(
            breeds.filter(F.col("breed_name").isNotNull() & F.col("category_name").isNotNull())
            .join(category.select("category_name"), "category_name", "left_semi")
            .select("breed_name", "category_name", "description"),
            "breed_name",
            ["breed_name"],
        )
        breed = keep("breed", breed)

        # pets
        t = _missing_parent(pets, "breed_name", breed, "breed_name", "_no_breed")
        t = t.withColumn(
            "_broken",
            _rules(
                (
                    "not_null",
                    _any_null(
                        "pet_code", "pet_name", "breed_name", "age_months", "gender",
                        "price", "status", "listed_at", "tags",
                    ),
                ),
                ("domain", ~F.col("gender").isin(*GENDERS) | ~F.col("status").isin(*PET_STATUSES)),
                ("range", _negative("price", "age_months")),
                ("length", F.char_length("pet_name") > MAX_PET_NAME),
                ("reference", F.col("_no_breed")),
            ),
        )
        t = freeze("pets", t)
        reject_parts.append(_reject_rows(t, "pets", F.col("pet_code")))
        pet_rows = keep_first_of_repeated(
            t.filter(F.size("_broken") == 0).select(
                "pet_code", "pet_name", "breed_name", "age_months", "gender",
                "price", "status", "listed_at", "tags",
            ),
            "pet_code",
            FIRST_BY["pet"],
            lambda codes: freeze("repeated_pets", codes),
        )
        pet_rows = freeze("pet_rows", pet_rows)
        pet = keep("pet", pet_rows.drop("tags"))
        pet_tag = keep(
            "pet_tag",
            pet_rows.select("pet_code", F.explode("tags").alias("tag_name"))
            .filter(F.col("tag_name").isNotNull())
            .distinct(),
        )

        return breed, pet, pet_tag

    def products_branch():
        # suppliers, then the products that name them
        # suppliers: an email already used by a smaller-named supplier is refused
        pairs = products.select("supplier_name", "supplier_email").distinct()
        first_user = pairs.groupBy("supplier_email").agg(F.min("supplier_name").alias("_owner"))
        shared = (
            pairs.join(first_user, "supplier_email")
            .filter(F.col("supplier_name") > F.col("_owner"))
            .select("supplier_name", "supplier_email")
            .withColumn("_shared", F.lit(True))
        )
        refused = shared.select("supplier_name").distinct()
        supplier = (
            products.filter(
                F.col("supplier_name").isNotNull()
                & F.col("supplier_email").isNotNull()
                & F.col("supplier_country").isNotNull()
            )
            .join(refused, "supplier_name", "left_anti")
            .groupBy("supplier_name")
            .agg(
                F.min_by("supplier_email", "product_code").alias("contact_email"),
                F.min_by("supplier_country", "product_code").alias("country"),
            )
        )
        supplier = keep("supplier", supplier)

        # products
        p = products.join(shared, ["supplier_name", "supplier_email"], "left")
        p = _missing_parent(p, "category_name", category, "category_name", "_no_cat")
        p = _missing_parent(p, "supplier_name", supplier, "supplier_name", "_no_sup")
        p = p.withColumn(
            "_broken",
            _rules(
                (
                    "not_null",
                    _any_null(
                        "product_code", "product_name", "category_name", "supplier_name",
                        "supplier_email", "supplier_country", "unit_price", "stock_qty", "unit",
                    ),
                ),
                ("range", _negative("unit_price", "stock_qty")),
                ("shared_email", F.col("_shared").isNotNull()),
                ("reference", F.col("_no_cat") | F.col("_no_sup")),
            ),
        )
        p = freeze("products", p)
        reject_parts.append(_reject_rows(p, "products", F.col("product_code")))
        product = keep_first(
            p.filter(F.size("_broken") == 0).select(
                "product_code", "product_name", "category_name", "supplier_name",
                "unit_price", "stock_qty", "unit",
            ),
            "product_code",
            FIRST_BY["product"],
        )
        product = keep("product", product)

        return supplier, product

    def orders_branch():
        # customers, then the orders that name them
        # customers: the earliest extract of each email
        s = shoppers.withColumn(
            "_broken",
            _rules(
                (
                    "not_null",
                    _any_null(
                        "email", "first_name", "last_name", "country", "registered_at", "extract_date"
                    ),
                ),
            ),
        )
        named = s.filter(F.col("email").isNotNull()).repartition("email")
        first_extract = freeze("shoppers", keep_first(named, "email", ["extract_date"]))
        reject_parts.append(
            _reject_rows(
                first_extract.unionByName(s.filter(F.col("email").isNull())), "shoppers", F.col("email")
            )
        )
        customer = keep(
            "customer",
            first_extract.filter(F.size("_broken") == 0).select(
                "email", "first_name", "last_name", "phone", "city", "country", "registered_at"
            ),
        )

        # orders
        emails = customer.select(F.col("email").alias("customer_email"))
        o = _order_rules(_unknown_parent(orders, ["customer_email"], emails, "_no_cust", freeze))
        o = freeze("shop_orders", o)
        reject_parts.append(_reject_rows(o, "shop_orders", F.col("order_code")))
        order = keep_first_of_repeated(
            o.filter(F.size("_broken") == 0).select(
                "order_code", "customer_email", "order_date", "status", "payment_method",
                "total_amount", "shipping_city", "shipping_country", "landed_at",
            ),
            "order_code",
            FIRST_BY["order"],
            lambda codes: freeze("repeated_orders", codes),
        )
        order = keep("order", order)

        return customer, order

    # the three branches share only the category table: run them side by side
    (breed, pet, pet_tag), (supplier, product), (customer, order) = run_concurrently(
        pets_branch, products_branch, orders_branch
    )

    # order lines, split by kind
    pet_items = pet.select(F.col("pet_code").alias("item_code"), F.lit("pet").alias("line_type"))
    product_items = product.select(F.col("product_code").alias("item_code"), F.lit("product").alias("line_type"))
    ln = _unknown_parent(lines, ["item_code", "line_type"], pet_items.unionByName(product_items), "_no_item", freeze)
    ln = _missing_parent(ln, "order_code", order, "order_code", "_no_order")
    is_product = F.col("line_type") == "product"
    ln = ln.withColumn(
        "_broken",
        _rules(
            (
                "not_null",
                _any_null("order_code", "line_type", "item_code", "unit_price")
                | (is_product & F.col("quantity").isNull()),
            ),
            ("domain", ~F.col("line_type").isin("pet", "product")),
            ("range", _negative("unit_price") | (is_product & (F.col("quantity") <= 0))),
            (
                "reference",
                F.col("_no_order")
                | (F.col("item_code").isNotNull() & (F.col("_no_item") | F.col("line_type").isNull())),
            ),
        ),
    )
    # The lines of an order are together now: keep one valid line per item, and
    # every line that breaks a rule.
    ln = ln.withColumn("_own", F.when(F.size("_broken") > 0, F.monotonically_increasing_id()))
    ln = keep_first(
        ln.select(*lines.columns, "_broken", "_own"),
        ["order_code", "line_type", "item_code", "_own"],
        FIRST_BY["order_line"],
    ).drop("_own")
    ln = freeze("order_lines", ln)
    reject_parts.append(
        _reject_rows(ln, "order_lines", F.concat("order_code", F.lit("/"), "item_code"))
    )
    valid_lines = ln.filter(F.size("_broken") == 0)
    order_pet = valid_lines.filter(F.col("line_type") == "pet").select(
        "order_code", F.col("item_code").alias("pet_code"), F.col("unit_price").alias("sale_price")
    )
    order_pet = keep("order_pet", order_pet)
    order_product = valid_lines.filter(is_product).select(
        "order_code", F.col("item_code").alias("product_code"), "quantity", "unit_price"
    )
    order_product = keep("order_product", order_product)

    tables = {
        "category": category,
        "breed": breed,
        "supplier": supplier,
        "product": product,
        "pet": pet,
        "pet_tag": pet_tag,
        "customer": customer,
        "order": order,
        "order_pet": order_pet,
        "order_product": order_product,
    }
    rejects = reduce(DataFrame.unionByName, reject_parts)
    return RetailLoad(tables=tables, rejects=rejects)


def _reject_rows(df: DataFrame, table: str, key: Column) -> DataFrame:
    return df.filter(F.size("_broken") > 0).select(
        F.lit(table).alias("table_name"),
        key.cast("string").alias("row_key"),
        F.explode("_broken").alias("rule"),
    )


class LoadRejected(RuntimeError):
    """Raised in strict mode when a table has rejected rows."""


REJECT_SOURCE = {
    "product": "products",
    "supplier": "products",
    "pet": "pets",
    "pet_tag": "pets",
    "customer": "shoppers",
    "order": "shop_orders",
    "order_pet": "order_lines",
    "order_product": "order_lines",
}
#: Tables whose rows each table refers to.
PARENTS = {
    "breed": ("category",),
    "product": ("category", "supplier"),
    "pet": ("breed",),
    "pet_tag": ("pet",),
    "order": ("customer",),
    "order_pet": ("order", "pet"),
    "order_product": ("order", "product"),
}


def blocked_tables(dirty: set[str]) -> set[str]:
    """Tables that a strict load leaves alone when the sources ``dirty`` have
    rejected rows: those made from them, and all that refer to such a table."""
    blocked = {name for name, source in REJECT_SOURCE.items() if source in dirty}
    while more := {n for n, parents in PARENTS.items() if n not in blocked and blocked.intersection(parents)}:
        blocked |= more
    return blocked


@work_tables()
def load(
    spark: SparkSession,
    src: dict[str, DataFrame],
    target: str,
    strict: bool = False,
) -> DataFrame:
    """Validate ``src`` and store the operational tables below ``target``.

    Each table is ``<target>/<name>``; each run's quarantine is a new
    version below ``<target>/_rejects`` (see :func:`read_rejects`).  Parents are stored before their children are
    validated, and children check references against the stored parents.
    Stored rows win over re-sent ones, so a rerun appends nothing.  With
    ``strict`` a table whose source has any rejected row writes nothing, nor
    does any table that refers to it, and
    :class:`LoadRejected` is raised once the clean tables are stored.
    Returns ``(table_name, rows)`` of the stored tables.
    """
    work = fresh_path(spark, "load-work")
    held: list[str] = []

    def freeze(name: str, rows: DataFrame) -> DataFrame:
        path = f"{work}/{name}"
        rows.write.option("compression", "zstd").mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    def keep(name: str, rows: DataFrame) -> DataFrame:
        path = f"{target}/{name}"
        if not strict:
            store_new_rows(spark, rows, path, KEYS[name])
            return spark.read.parquet(path)
        # strict: hold the rows until every source's rejects are known
        copy = f"{work}/held-{name}"
        rows.write.option("compression", "zstd").mode("errorifexists").parquet(copy)
        held.append(name)
        staged_rows = spark.read.parquet(copy)
        if is_parquet_table(spark, path):
            return spark.read.parquet(path).unionByName(staged_rows)
        return staged_rows

    staged = stage(src, keep=keep, freeze=freeze)
    staged.rejects.write.mode("errorifexists").parquet(next_version(spark, f"{target}/_rejects"))
    # at most one name for each source
    dirty = {r[0] for r in read_rejects(spark, target).select("table_name").distinct().collect()} if strict else set()
    blocked = [n for n in held if n in blocked_tables(dirty)]
    for name in held:
        if name not in blocked:
            store_new_rows(spark, spark.read.parquet(f"{work}/held-{name}"), f"{target}/{name}", KEYS[name])
    remove_path(spark, work)
    if blocked:
        raise LoadRejected(f"rejected rows block tables: {', '.join(blocked)}")
    return audit(spark, target)


def store_new_rows(spark: SparkSession, rows: DataFrame, path: str, key) -> None:
    """Append the rows (already one per key) whose key is not stored yet."""
    if is_parquet_table(spark, path):
        stored = spark.read.parquet(path)
        fresh = insert_if_absent(stored, rows.select(*stored.columns), key, key)
        fresh.write.option("compression", "zstd").mode("append").parquet(path)
    else:
        rows.write.option("compression", "zstd").mode("append").parquet(path)


def read_operational(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{target}/{name}") for name in OPERATIONAL_TABLES}


def audit(spark: SparkSession, target: str) -> DataFrame:
    return row_counts(read_operational(spark, target), "table_name", "rows")


def read_rejects(spark: SparkSession, target: str) -> DataFrame:
    """The quarantine of the latest load into ``target``."""
    return spark.read.parquet(latest_version(spark, f"{target}/_rejects"))


def audit_existing(spark: SparkSession, target: str) -> DataFrame:
    """Row counts of the operational tables stored so far."""
    present = {
        name: spark.read.parquet(f"{target}/{name}")
        for name in OPERATIONAL_TABLES
        if is_parquet_table(spark, f"{target}/{name}")
    }
    return row_counts(present, "table_name", "rows")


# ------------------------------------------------------ reference SQL (DuckDB)


def _sql_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


# The operational tables as DuckDB common table expressions over the raw
# tables; reports append their SELECT to this.
OPERATIONAL_TABLES_SQL = f"""
category AS (
    SELECT category_name, min(category_description) AS description FROM breeds GROUP BY category_name
),
breed AS (
    SELECT breed_name, category_name, description FROM breeds
    WHERE breed_name IS NOT NULL AND category_name IN (SELECT category_name FROM category)
),
supplier_pairs AS (SELECT DISTINCT supplier_name, supplier_email FROM products),
shared AS (
    SELECT p.supplier_name, p.supplier_email FROM supplier_pairs p
    WHERE EXISTS (SELECT 1 FROM supplier_pairs q
                  WHERE q.supplier_email = p.supplier_email AND q.supplier_name < p.supplier_name)
),
supplier AS (
    SELECT supplier_name, arg_min(supplier_country, product_code) AS country FROM products
    WHERE supplier_name IS NOT NULL AND supplier_email IS NOT NULL AND supplier_country IS NOT NULL
      AND supplier_name NOT IN (SELECT supplier_name FROM shared)
    GROUP BY supplier_name
),
product AS (
    SELECT product_code, product_name, category_name, supplier_name, unit_price, stock_qty, unit
    FROM products p
    WHERE product_code IS NOT NULL AND product_name IS NOT NULL AND category_name IS NOT NULL
      AND supplier_name IS NOT NULL AND supplier_email IS NOT NULL AND supplier_country IS NOT NULL
      AND unit_price IS NOT NULL AND stock_qty IS NOT NULL AND unit IS NOT NULL
      AND unit_price >= 0 AND stock_qty >= 0
      AND NOT EXISTS (SELECT 1 FROM shared s WHERE s.supplier_name = p.supplier_name
                                               AND s.supplier_email = p.supplier_email)
      AND category_name IN (SELECT category_name FROM category)
      AND supplier_name IN (SELECT supplier_name FROM supplier)
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY product_name) = 1
),
pet_rows AS (
    SELECT * FROM pets
    WHERE pet_code IS NOT NULL AND pet_name IS NOT NULL AND breed_name IS NOT NULL
      AND age_months IS NOT NULL AND gender IS NOT NULL AND price IS NOT NULL AND status IS NOT NULL
      AND listed_at IS NOT NULL AND tags IS NOT NULL
      AND gender IN {_sql_list(GENDERS)} AND status IN {_sql_list(PET_STATUSES)}
      AND price >= 0 AND age_months >= 0 AND length(pet_name) <= {MAX_PET_NAME}
      AND breed_name IN (SELECT breed_name FROM breed)
    QUALIFY row_number() OVER (PARTITION BY pet_code ORDER BY listed_at, price) = 1
),
pet AS (
    SELECT pet_code, pet_name, breed_name, age_months, gender, price, status, listed_at FROM pet_rows
),
pet_tag AS (
    SELECT DISTINCT pet_code, tag_name FROM (SELECT pet_code, unnest(tags) AS tag_name FROM pet_rows)
    WHERE tag_name IS NOT NULL
),
customer AS (
    SELECT email, first_name, last_name, phone, city, country, registered_at FROM (
        SELECT * FROM shoppers WHERE email IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY email ORDER BY extract_date) = 1
    )
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND country IS NOT NULL
      AND registered_at IS NOT NULL AND extract_date IS NOT NULL
),
"order" AS (
    SELECT * FROM shop_orders
    WHERE order_code IS NOT NULL AND customer_email IS NOT NULL AND order_date IS NOT NULL
      AND status IS NOT NULL AND payment_method IS NOT NULL AND total_amount IS NOT NULL
      AND landed_at IS NOT NULL
      AND status IN {_sql_list(ORDER_STATUSES)} AND payment_method IN {_sql_list(PAYMENT_METHODS)}
      AND total_amount >= 0 AND customer_email IN (SELECT email FROM customer)
    QUALIFY row_number() OVER (PARTITION BY order_code ORDER BY landed_at) = 1
),
valid_lines AS (
    SELECT * FROM order_lines
    WHERE order_code IS NOT NULL AND line_type IS NOT NULL AND item_code IS NOT NULL
      AND unit_price IS NOT NULL AND unit_price >= 0
      AND order_code IN (SELECT order_code FROM "order")
      AND ((line_type = 'pet' AND item_code IN (SELECT pet_code FROM pet))
        OR (line_type = 'product' AND quantity IS NOT NULL AND quantity > 0
            AND item_code IN (SELECT product_code FROM product)))
),
order_pet AS (
    SELECT order_code, item_code AS pet_code, unit_price AS sale_price FROM valid_lines
    WHERE line_type = 'pet'
    QUALIFY row_number() OVER (PARTITION BY order_code, item_code ORDER BY quantity NULLS FIRST, unit_price) = 1
),
order_product AS (
    SELECT order_code, item_code AS product_code, quantity, unit_price FROM valid_lines
    WHERE line_type = 'product'
    QUALIFY row_number() OVER (PARTITION BY order_code, item_code ORDER BY quantity, unit_price) = 1
)
"""

LOADED_ROW_COUNTS_SQL = "WITH " + OPERATIONAL_TABLES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM \"{t}\"" for t in OPERATIONAL_TABLES
)


def _rules_sql(table: str, key: str, rules: list[tuple[str, str]], source: str) -> str:
    cases = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return (
        f"SELECT '{table}' AS table_name, row_key, rule FROM ("
        f"SELECT CAST({key} AS VARCHAR) AS row_key, "
        f"unnest(list_distinct(list_filter([{cases}], lambda x: x IS NOT NULL))) AS rule "
        f"FROM {source})"
    )


_PRODUCT_NULLS = " OR ".join(
    f"{c} IS NULL"
    for c in ("product_code", "product_name", "category_name", "supplier_name", "supplier_email",
              "supplier_country", "unit_price", "stock_qty", "unit")
)
_PET_NULLS = " OR ".join(
    f"{c} IS NULL"
    for c in ("pet_code", "pet_name", "breed_name", "age_months", "gender", "price", "status", "listed_at", "tags")
)
_ORDER_NULLS = " OR ".join(
    f"{c} IS NULL"
    for c in ("order_code", "customer_email", "order_date", "status", "payment_method", "total_amount", "landed_at")
)
_IS_SHARED = (
    "EXISTS (SELECT 1 FROM shared s WHERE s.supplier_name = p.supplier_name AND s.supplier_email = p.supplier_email)"
)

REJECTED_ROWS_SQL = "WITH " + OPERATIONAL_TABLES_SQL + "\n" + "\nUNION ALL\n".join(
    [
        _rules_sql(
            "products",
            "product_code",
            [
                ("not_null", _PRODUCT_NULLS),
                ("range", "unit_price < 0 OR stock_qty < 0"),
                ("shared_email", _IS_SHARED),
                (
                    "reference",
                    "(category_name IS NOT NULL AND category_name NOT IN (SELECT category_name FROM category)) "
                    "OR (supplier_name IS NOT NULL AND supplier_name NOT IN (SELECT supplier_name FROM supplier))",
                ),
            ],
            "products p",
        ),
        _rules_sql(
            "pets",
            "pet_code",
            [
                ("not_null", _PET_NULLS),
                ("domain", f"gender NOT IN {_sql_list(GENDERS)} OR status NOT IN {_sql_list(PET_STATUSES)}"),
                ("range", "price < 0 OR age_months < 0"),
                ("length", f"length(pet_name) > {MAX_PET_NAME}"),
                ("reference", "breed_name IS NOT NULL AND breed_name NOT IN (SELECT breed_name FROM breed)"),
            ],
            "pets",
        ),
        _rules_sql(
            "shoppers",
            "email",
            [
                (
                    "not_null",
                    "email IS NULL OR first_name IS NULL OR last_name IS NULL OR country IS NULL "
                    "OR registered_at IS NULL OR extract_date IS NULL",
                )
            ],
            "(SELECT * FROM shoppers WHERE email IS NOT NULL "
            "QUALIFY row_number() OVER (PARTITION BY email ORDER BY extract_date) = 1 "
            "UNION ALL SELECT * FROM shoppers WHERE email IS NULL)",
        ),
        _rules_sql(
            "shop_orders",
            "order_code",
            [
                ("not_null", _ORDER_NULLS),
                (
                    "domain",
                    f"status NOT IN {_sql_list(ORDER_STATUSES)} OR payment_method NOT IN {_sql_list(PAYMENT_METHODS)}",
                ),
                ("range", "total_amount < 0"),
                ("reference", "customer_email IS NOT NULL AND customer_email NOT IN (SELECT email FROM customer)"),
            ],
            "shop_orders",
        ),
        _rules_sql(
            "order_lines",
            "order_code || '/' || item_code",
            [
                (
                    "not_null",
                    "order_code IS NULL OR line_type IS NULL OR item_code IS NULL OR unit_price IS NULL "
                    "OR (line_type = 'product' AND quantity IS NULL)",
                ),
                ("domain", "line_type NOT IN ('pet', 'product')"),
                ("range", "unit_price < 0 OR (line_type = 'product' AND quantity <= 0)"),
                (
                    "reference",
                    "(order_code IS NOT NULL AND order_code NOT IN (SELECT order_code FROM \"order\")) "
                    "OR (item_code IS NOT NULL AND NOT coalesce("
                    "(line_type = 'pet' AND item_code IN (SELECT pet_code FROM pet)) "
                    "OR (line_type = 'product' AND item_code IN (SELECT product_code FROM product)), false))",
                ),
            ],
            "order_lines",
        ),
    ]
)
