"""Data-quality checks of the raw shop, gym and network tables.

These are the constraints the operational schema declares (required
columns, keys, references, ranges, coded domains, text lengths and value
formats), run as reports over the raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.timeofday import is_clock_text
from wareloom.operators import quality as Q
from wareloom.plans.photos import DATE_PATTERN
from wareloom.plans.retail_load import GENDERS, ORDER_STATUSES, PAYMENT_METHODS, PET_STATUSES
from wareloom.session import read_table


def _line_key():
    return F.concat(F.col("order_code"), F.lit("/"), F.col("item_code"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(t: dict[str, DataFrame]) -> DataFrame:
    is_product = F.col("line_type") == "product"
    return _union(
        [
            Q.violations(
                t["products"],
                "products",
                F.col("product_code"),
                Q.null_rules(
                    ["product_name", "category_name", "supplier_name", "supplier_email",
                     "supplier_country", "unit_price", "stock_qty", "unit"]
                ),
            ),
            Q.violations(
                t["pets"],
                "pets",
                F.col("pet_code"),
                Q.null_rules(
                    ["pet_name", "breed_name", "age_months", "gender", "price", "status", "listed_at"]
                ),
            ),
            Q.violations(
                t["shop_orders"],
                "shop_orders",
                F.col("order_code"),
                Q.null_rules(["customer_email", "order_date", "status", "payment_method", "total_amount"]),
            ),
            Q.violations(
                t["order_lines"],
                "order_lines",
                _line_key(),
                Q.null_rules(
                    ["line_type", "item_code", "unit_price", "quantity"],
                    when={"quantity": F.coalesce(is_product, F.lit(False))},
                ),
            ),
        ]
    )


def unique_violations(t: dict[str, DataFrame]) -> DataFrame:
    suppliers = t["products"].select("supplier_name", "supplier_email").distinct()
    return _union(
        [
            Q.duplicate_keys(t["products"], "products", ["product_code"]),
            Q.duplicate_keys(t["pets"], "pets", ["pet_code"]),
            Q.duplicate_keys(t["shop_orders"], "shop_orders", ["order_code"]),
            Q.duplicate_keys(t["order_lines"], "order_lines", ["order_code", "item_code"], _line_key()),
            Q.duplicate_keys(suppliers, "suppliers", ["supplier_email"]),
        ]
    )


def reference_violations(t: dict[str, DataFrame]) -> DataFrame:
    lines = t["order_lines"]
    return _union(
        [
            Q.orphans(t["pets"], "breed_name", t["breeds"], "breed_name", "pets.breed_name"),
            Q.orphans(t["products"], "category_name", t["breeds"], "category_name", "products.category_name"),
            Q.orphans(t["shop_orders"], "customer_email", t["shoppers"], "email", "shop_orders.customer_email"),
            Q.orphans(lines, "order_code", t["shop_orders"], "order_code", "order_lines.order_code"),
            Q.orphans(
                lines.filter(F.col("line_type") == "pet"), "item_code", t["pets"], "pet_code", "order_lines.pet"
            ),
            Q.orphans(
                lines.filter(F.col("line_type") == "product"),
                "item_code",
                t["products"],
                "product_code",
                "order_lines.product",
            ),
        ]
    )


def nonneg(c: str) -> Q.Rule:
    return Q.range_rule(c, F.col(c) >= 0)


def clock(c: str) -> Q.Rule:
    return Q.Rule(c, F.col(c).isNotNull() & ~F.coalesce(is_clock_text(F.col(c)), F.lit(False)))


def range_violations(t: dict[str, DataFrame]) -> DataFrame:
    dec = "decimal(12,2)"
    return _union(
        [
            Q.violations(t["products"], "products", F.col("product_code"),
                         [nonneg("unit_price"), nonneg("stock_qty")], dec),
            Q.violations(t["pets"], "pets", F.col("pet_code"), [nonneg("price"), nonneg("age_months")], dec),
            Q.violations(t["shop_orders"], "shop_orders", F.col("order_code"), [nonneg("total_amount")], dec),
            Q.violations(
                t["order_lines"],
                "order_lines",
                _line_key(),
                [
                    nonneg("unit_price"),
                    Q.range_rule("quantity", F.col("quantity") > 0, F.col("line_type") == "product"),
                ],
                dec,
            ),
        ]
    )


def domain_violations(t: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            Q.violations(
                t["pets"],
                "pets",
                F.col("pet_code"),
                [Q.domain_rule("gender", GENDERS), Q.domain_rule("status", PET_STATUSES)],
                "string",
            ),
            Q.violations(
                t["shop_orders"],
                "shop_orders",
                F.col("order_code"),
                [Q.domain_rule("status", ORDER_STATUSES), Q.domain_rule("payment_method", PAYMENT_METHODS)],
                "string",
            ),
        ]
    )


def type_violations(t: dict[str, DataFrame]) -> DataFrame:
    us_date = F.col("dt").isNotNull() & (
        ~F.col("dt").rlike(DATE_PATTERN) | F.try_to_date(F.col("dt"), "MM/dd/yyyy").isNull()
    )
    return _union(
        [
            Q.violations(
                t["pets"],
                "pets",
                F.col("pet_code"),
                [Q.length_rule("pet_code", 50), Q.length_rule("pet_name", 100), Q.length_rule("breed_name", 100)],
                "string",
            ),
            Q.violations(
                t["shoppers"],
                "shoppers",
                F.col("email"),
                [Q.length_rule("email", 255)]
                + [Q.length_rule(c, 100) for c in ("first_name", "last_name", "city", "country")],
                "string",
            ),
            Q.violations(
                t["shop_orders"],
                "shop_orders",
                F.col("order_code"),
                [Q.length_rule("order_code", 50), Q.length_rule("status", 30), Q.length_rule("payment_method", 30)],
                "string",
            ),
            Q.violations(t["gym_checkins"], "gym_checkins", F.col("v_id"), [clock("time_in"), clock("time_out")], "string"),
            Q.violations(t["net_activity"], "net_activity", F.col("activity_id"), [Q.Rule("dt", us_date)], "string"),
        ]
    )


# ---------------------------------------------------------- ready-made jobs

CHECKED = (
    "breeds", "products", "pets", "shoppers", "shop_orders", "order_lines", "gym_checkins", "net_activity",
)


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in CHECKED}


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return not_null_violations(_tables(spark, folder))


def run_check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return unique_violations(_tables(spark, folder))


def run_check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return reference_violations(_tables(spark, folder))


def run_check_range(spark: SparkSession, folder: str) -> DataFrame:
    return range_violations(_tables(spark, folder))


def run_check_domain(spark: SparkSession, folder: str) -> DataFrame:
    return domain_violations(_tables(spark, folder))


def run_check_types(spark: SparkSession, folder: str) -> DataFrame:
    return type_violations(_tables(spark, folder))


# ------------------------------------------------------ reference SQL (DuckDB)

def _union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


_LINE_KEY_SQL = "order_code || '/' || item_code"

NOT_NULL_VIOLATIONS_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, '{c}' AS column_name FROM {t} WHERE {c} IS NULL{extra}"
        for t, k, cols, extra in [
            ("products", "product_code", ["product_name", "category_name", "supplier_name", "supplier_email",
                                          "supplier_country", "unit_price", "stock_qty", "unit"], ""),
            ("pets", "pet_code", ["pet_name", "breed_name", "age_months", "gender", "price", "status", "listed_at"], ""),
            ("shop_orders", "order_code", ["customer_email", "order_date", "status", "payment_method", "total_amount"], ""),
            ("order_lines", _LINE_KEY_SQL, ["line_type", "item_code", "unit_price"], ""),
        ]
        for c in cols
    ]
    + [
        f"SELECT 'order_lines', {_LINE_KEY_SQL}, 'quantity' FROM order_lines "
        "WHERE quantity IS NULL AND line_type = 'product'"
    ]
)

UNIQUE_VIOLATIONS_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS copies "
        f"FROM {src} WHERE {nn} GROUP BY 2 HAVING count(*) > 1"
        for t, k, src, nn in [
            ("products", "product_code", "products", "product_code IS NOT NULL"),
            ("pets", "pet_code", "pets", "pet_code IS NOT NULL"),
            ("shop_orders", "order_code", "shop_orders", "order_code IS NOT NULL"),
            ("order_lines", _LINE_KEY_SQL, "order_lines", "order_code IS NOT NULL AND item_code IS NOT NULL"),
            ("suppliers", "supplier_email", "(SELECT DISTINCT supplier_name, supplier_email FROM products)",
             "supplier_email IS NOT NULL"),
        ]
    ]
)

REFERENCE_VIOLATIONS_SQL = _union_all(
    [
        f"SELECT '{name}' AS child, {ref} AS value, CAST(count(*) AS BIGINT) AS rows FROM {child} "
        f"WHERE {ref} IS NOT NULL{extra} AND {ref} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) GROUP BY 2"
        for name, child, ref, parent, pk, extra in [
            ("pets.breed_name", "pets", "breed_name", "breeds", "breed_name", ""),
            ("products.category_name", "products", "category_name", "breeds", "category_name", ""),
            ("shop_orders.customer_email", "shop_orders", "customer_email", "shoppers", "email", ""),
            ("order_lines.order_code", "order_lines", "order_code", "shop_orders", "order_code", ""),
            ("order_lines.pet", "order_lines", "item_code", "pets", "pet_code", " AND line_type = 'pet'"),
            ("order_lines.product", "order_lines", "item_code", "products", "product_code", " AND line_type = 'product'"),
        ]
    ]
)

RANGE_VIOLATIONS_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, '{c}' AS column_name, "
        f"CAST({c} AS DECIMAL(12,2)) AS value FROM {t} WHERE {cond}"
        for t, k, c, cond in [
            ("products", "product_code", "unit_price", "unit_price < 0"),
            ("products", "product_code", "stock_qty", "stock_qty < 0"),
            ("pets", "pet_code", "price", "price < 0"),
            ("pets", "pet_code", "age_months", "age_months < 0"),
            ("shop_orders", "order_code", "total_amount", "total_amount < 0"),
            ("order_lines", _LINE_KEY_SQL, "unit_price", "unit_price < 0"),
            ("order_lines", _LINE_KEY_SQL, "quantity", "line_type = 'product' AND quantity <= 0"),
        ]
    ]
)


def _in_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


DOMAIN_VIOLATIONS_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, '{c}' AS column_name, "
        f"CAST({c} AS VARCHAR) AS value FROM {t} WHERE {c} NOT IN {_in_list(vals)}"
        for t, k, c, vals in [
            ("pets", "pet_code", "gender", GENDERS),
            ("pets", "pet_code", "status", PET_STATUSES),
            ("shop_orders", "order_code", "status", ORDER_STATUSES),
            ("shop_orders", "order_code", "payment_method", PAYMENT_METHODS),
        ]
    ]
)

_CLOCK_SQL = "([01]?[0-9]|2[0-3]):[0-5][0-9]"
TYPE_VIOLATIONS_SQL = _union_all(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, '{c}' AS column_name, "
        f"CAST({c} AS VARCHAR) AS value FROM {t} WHERE {c} IS NOT NULL AND {cond}"
        for t, k, c, cond in [
            ("pets", "pet_code", "pet_code", "length(pet_code) > 50"),
            ("pets", "pet_code", "pet_name", "length(pet_name) > 100"),
            ("pets", "pet_code", "breed_name", "length(breed_name) > 100"),
            ("shoppers", "email", "email", "length(email) > 255"),
            ("shoppers", "email", "first_name", "length(first_name) > 100"),
            ("shoppers", "email", "last_name", "length(last_name) > 100"),
            ("shoppers", "email", "city", "length(city) > 100"),
            ("shoppers", "email", "country", "length(country) > 100"),
            ("shop_orders", "order_code", "order_code", "length(order_code) > 50"),
            ("shop_orders", "order_code", "status", "length(status) > 30"),
            ("shop_orders", "order_code", "payment_method", "length(payment_method) > 30"),
            ("gym_checkins", "v_id", "time_in", f"NOT regexp_full_match(time_in, '{_CLOCK_SQL}')"),
            ("gym_checkins", "v_id", "time_out", f"NOT regexp_full_match(time_out, '{_CLOCK_SQL}')"),
            ("net_activity", "activity_id", "dt",
             "(NOT regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR try_strptime(dt, '%m/%d/%Y') IS NULL)"),
        ]
    ]
)
