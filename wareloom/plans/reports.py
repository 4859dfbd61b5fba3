"""Shop reports over the operational layer and over the warehouse.

Operational reports take the dict of operational tables; warehouse reports
take a :class:`~wareloom.plans.warehouse.Warehouse`.  Each ``run_*`` function
is the ready-to-run job over a folder of raw tables: it builds (once per
session) the layer it needs and returns the report DataFrame.

Averages divide exact decimal sums by counts and round half away from zero.
Order-level reports aggregate each order's lines first: where a report
reproduces the pairing of pet and product lines of one order, the pairing is
expressed as multiplying each side's per-order sum by the other side's line
count, which gives the same totals without materializing pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wareloom.functions import calendar as cal
from wareloom.functions.numeric import div_round, money_sum
from wareloom.operators.loading import broadcast_small
from wareloom.operators.scd import as_of
from wareloom.plans import layers
from wareloom.plans.retail_load import OPERATIONAL_TABLES_SQL, read_operational
from wareloom.plans.warehouse import Warehouse, changed_months, rerun_audit
from wareloom.session import fresh_path, read_table

SOLD_STATUSES = ("delivered", "shipped", "processing")
CANCELLED = "cancelled"


# ---------------------------------------------------------------- operational


def _per_order_lines(oltp: dict[str, DataFrame]) -> DataFrame:
    """Per order: pet line count and sum, product line count and sum."""
    pets = oltp["order_pet"].groupBy("order_code").agg(
        F.count(F.lit(1)).alias("pet_lines"), F.sum("sale_price").alias("pet_sum")
    )
    products = oltp["order_product"].groupBy("order_code").agg(
        F.count(F.lit(1)).alias("product_lines"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("product_sum"),
    )
    return pets.join(products, "order_code", "full")


def _live_orders(oltp: dict[str, DataFrame]) -> DataFrame:
    return oltp["order"].filter(F.col("status") != CANCELLED)


def top_breeds(oltp: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """Breeds with the highest pet revenue from delivered, shipped or
    processing orders; top ``k`` by revenue, ties by breed name."""
    sold = (
        oltp["order_pet"]
        .join(oltp["order"].filter(F.col("status").isin(*SOLD_STATUSES)).select("order_code"), "order_code")
        .join(oltp["pet"].select("pet_code", "breed_name"), "pet_code")
        .join(oltp["breed"].select("breed_name", "category_name"), "breed_name")
    )
    g = sold.groupBy("breed_name", "category_name").agg(
        F.count(F.lit(1)).alias("pets_sold"), money_sum("sale_price").alias("total_revenue")
    )
    return (
        g.select(
            "breed_name",
            "category_name",
            "pets_sold",
            "total_revenue",
            div_round(F.col("total_revenue"), F.col("pets_sold"), 2).alias("avg_sale_price"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("breed_name").asc())
        .limit(k)
    )


def _monthly(oltp: dict[str, DataFrame], paired: bool) -> DataFrame:
    per_order = _per_order_lines(oltp)
    o = _live_orders(oltp).select("order_code", cal.month_start(F.col("order_date")).alias("month"))
    j = o.join(per_order, "order_code", "left")
    pet_sum = F.coalesce(F.col("pet_sum"), F.lit(0))
    product_sum = F.coalesce(F.col("product_sum"), F.lit(0))
    if paired:
        # each pet line meets every product line of its order (or one empty line)
        pet_sum = pet_sum * F.greatest(F.coalesce(F.col("product_lines"), F.lit(0)), F.lit(1))
        product_sum = product_sum * F.greatest(F.coalesce(F.col("pet_lines"), F.lit(0)), F.lit(1))
    g = j.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(pet_sum).alias("pet_revenue"),
        money_sum(product_sum).alias("product_revenue"),
    )
    return g.select(
        "month",
        "total_orders",
        "pet_revenue",
        "product_revenue",
        (F.col("pet_revenue") + F.col("product_revenue")).cast("decimal(38,2)").alias("total_revenue"),
    ).orderBy("month")


def monthly_revenue(oltp: dict[str, DataFrame]) -> DataFrame:
    """Monthly orders and revenue of non-cancelled orders, where an order
    with p pet and q product lines counts each pet sale q times and each
    product line p times (a side with no lines counts as one empty line)."""
    return _monthly(oltp, paired=True)


def monthly_revenue_exact(oltp: dict[str, DataFrame]) -> DataFrame:
    """Monthly orders and revenue of non-cancelled orders, each line once."""
    return _monthly(oltp, paired=False)


def mixed_order_customers(oltp: dict[str, DataFrame]) -> DataFrame:
    """Customers of non-cancelled orders holding both pets and products, with
    each side's spend multiplied by the other side's line count."""
    per_order = _per_order_lines(oltp).filter(
        (F.col("pet_lines") > 0) & (F.col("product_lines") > 0)
    )
    j = (
        _live_orders(oltp)
        .select("order_code", "customer_email")
        .join(per_order, "order_code")
        .join(
            oltp["customer"].select(
                F.col("email").alias("customer_email"), "first_name", "last_name", "country"
            ),
            "customer_email",
        )
    )
    g = j.groupBy("customer_email", "first_name", "last_name", "country").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(F.col("pet_sum") * F.col("product_lines")).alias("pet_spend"),
        money_sum(F.col("product_sum") * F.col("pet_lines")).alias("product_spend"),
    )
    return g.select(
        F.col("customer_email").alias("email"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "country",
        "total_orders",
        "pet_spend",
        "product_spend",
    ).orderBy((F.col("pet_spend") + F.col("product_spend")).desc(), F.col("email").asc())


def product_categories(oltp: dict[str, DataFrame]) -> DataFrame:
    """Per product category, over non-cancelled orders: orders containing
    it, units, revenue at the line's own price and distinct products."""
    lines = (
        oltp["order_product"]
        .join(_live_orders(oltp).select("order_code"), "order_code")
        .join(oltp["product"].select("product_code", "category_name"), "product_code")
    )
    g = lines.groupBy("category_name").agg(
        F.count_distinct("order_code").alias("orders_containing"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        money_sum(F.col("quantity") * F.col("unit_price")).alias("total_revenue"),
        F.count_distinct("product_code").alias("distinct_products_sold"),
    )
    return g.orderBy(F.col("total_revenue").desc(), F.col("category_name").asc())


def inventory_status(oltp: dict[str, DataFrame]) -> DataFrame:
    """Per pet category: listed pets by status and their average price."""
    pets = oltp["pet"].join(oltp["breed"].select("breed_name", "category_name"), "breed_name")
    g = pets.groupBy("category_name").agg(
        F.count_if(F.col("status") == "available").alias("available"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("status") == "sold").alias("sold"),
        F.count(F.lit(1)).alias("total_listed"),
        F.sum("price").alias("_price_sum"),
    )
    return g.select(
        "category_name",
        "available",
        "pending",
        "sold",
        "total_listed",
        div_round(F.col("_price_sum"), F.col("total_listed"), 2).alias("avg_listed_price"),
    ).orderBy(F.col("total_listed").desc(), F.col("category_name").asc())


def tag_prices(oltp: dict[str, DataFrame]) -> DataFrame:
    """Per tag: pets carrying it, orders selling them (any status), and the
    average and total sale price; tags never sold sort last."""
    tagged = oltp["pet_tag"].join(oltp["pet"].select("pet_code"), "pet_code")
    j = tagged.join(oltp["order_pet"], "pet_code", "left")
    g = j.groupBy("tag_name").agg(
        F.count_distinct("pet_code").alias("pets_with_tag"),
        F.count_distinct("order_code").alias("times_sold"),
        F.count("sale_price").alias("_sales"),
        money_sum("sale_price").alias("total_revenue"),
    )
    return g.select(
        "tag_name",
        "pets_with_tag",
        "times_sold",
        div_round(F.col("total_revenue"), F.col("_sales"), 2).alias("avg_sale_price"),
        "total_revenue",
    ).orderBy(F.col("avg_sale_price").desc_nulls_last(), F.col("tag_name").asc())


# ------------------------------------------------------------------ warehouse


def _dates(wh: Warehouse) -> DataFrame:
    # the calendar is bounded by construction, so it is always broadcast
    return F.broadcast(wh.read("dim_date"))


def quarterly_category_share(wh: Warehouse) -> DataFrame:
    """Pet sales per year, quarter and category with the category's share of
    the quarter's pet revenue."""
    f = (
        wh.read("fact_pet_sales")
        .join(_dates(wh).select("date_key", "year", "quarter"), "date_key")
        .join(wh.read("dim_breed").select("breed_key", "category_key"), "breed_key")
        .join(wh.read("dim_category").select("category_key", "category_name"), "category_key")
    )
    g = f.groupBy("year", "quarter", "category_name").agg(
        F.count(F.lit(1)).alias("pets_sold"), money_sum("sale_price").alias("total_revenue")
    )
    quarter_total = F.sum("total_revenue").over(Window.partitionBy("year", "quarter"))
    return g.select(
        "year",
        "quarter",
        "category_name",
        "pets_sold",
        "total_revenue",
        div_round(F.col("total_revenue"), F.col("pets_sold"), 2).alias("avg_price"),
        div_round(F.col("total_revenue") * 100, quarter_total, 1).alias("pct_of_quarter_revenue"),
    ).orderBy("year", "quarter", F.col("total_revenue").desc(), F.col("category_name").asc())


def _customer_spend(wh: Warehouse, by: str, versions: DataFrame) -> DataFrame:
    # summed per version before any join, so that a customer with a large share
    # of the sales is folded where the sales are read
    def spent(fact: str, amount: str, total: str, rows: str) -> DataFrame:
        per_version = (
            wh.read(fact).groupBy("customer_key").agg(money_sum(amount).alias("_sum"), F.count(F.lit(1)).alias("_n"))
        )
        joined = per_version.join(versions, "customer_key")
        if by == "customer_key":
            return joined.select(by, F.col("_sum").alias(total), F.col("_n").alias(rows))
        return joined.groupBy(by).agg(F.sum("_sum").alias(total), F.sum("_n").alias(rows))

    pet = spent("fact_pet_sales", "sale_price", "pet_revenue", "pets_bought")
    product = spent("fact_product_sales", "line_total", "product_revenue", "product_line_items")
    return pet.join(product, by, "full").select(
        by,
        F.coalesce("pet_revenue", F.lit(0)).cast("decimal(38,2)").alias("pet_revenue"),
        F.coalesce("product_revenue", F.lit(0)).cast("decimal(38,2)").alias("product_revenue"),
        F.coalesce("pets_bought", F.lit(0)).cast("long").alias("pets_bought"),
        F.coalesce("product_line_items", F.lit(0)).cast("long").alias("product_line_items"),
    )


def _top_spenders(spend: DataFrame, people: DataFrame, by: str, k: int) -> DataFrame:
    j = spend.join(people, by)
    return (
        j.select(
            "email",
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
            "country",
            "pet_revenue",
            "product_revenue",
            (F.col("pet_revenue") + F.col("product_revenue"))
            .cast("decimal(38,2)")
            .alias("total_lifetime_spend"),
            "pets_bought",
            "product_line_items",
        )
        .orderBy(F.col("total_lifetime_spend").desc(), F.col("email").asc())
        .limit(k)
    )


def top_customers(wh: Warehouse, k: int = 10) -> DataFrame:
    """Current customer versions with the highest spend booked on that
    version (spend on earlier versions of the customer is not counted)."""
    current = wh.read("dim_customer").filter("is_current")
    spend = _customer_spend(wh, "customer_key", current.select("customer_key"))
    return _top_spenders(spend, current, "customer_key", k)


def lifetime_spend_all_versions(wh: Warehouse, k: int = 10) -> DataFrame:
    """Customers with the highest spend over all their versions, named and
    located by their current version."""
    dim = wh.read("dim_customer")
    spend = _customer_spend(wh, "email", dim.select("customer_key", "email"))
    current = dim.filter("is_current").select("email", "first_name", "last_name", "country")
    return _top_spenders(spend, current, "email", k)


def supplier_country_trend(wh: Warehouse) -> DataFrame:
    """Monthly product orders, units and revenue per supplier country."""
    f = (
        wh.read("fact_product_sales")
        .join(_dates(wh).select("date_key", "year", "month_num", "month_name"), "date_key")
        .join(
            wh.read("dim_supplier").select("supplier_key", F.col("country").alias("supplier_country")),
            "supplier_key",
        )
    )
    g = f.groupBy("year", "month_num", "month_name", "supplier_country").agg(
        F.count_distinct("order_code").alias("orders"),
        F.sum("quantity").cast("long").alias("units_sold"),
        money_sum("line_total").alias("revenue"),
    )
    return g.select(
        "year", "month_name", "month_num", "supplier_country", "orders", "units_sold", "revenue"
    ).orderBy("year", "month_num", F.col("revenue").desc(), F.col("supplier_country").asc())


def sell_time_by_breed(wh: Warehouse) -> DataFrame:
    """Per breed: pets sold and days to sell, slowest breeds first."""
    f = (
        wh.read("fact_pet_sales")
        .filter(F.col("days_to_sell").isNotNull())
        .join(wh.read("dim_breed"), "breed_key")
        .join(wh.read("dim_category").select("category_key", "category_name"), "category_key")
    )
    g = f.groupBy("category_name", "breed_name").agg(
        F.count(F.lit(1)).alias("total_sold"),
        F.sum("days_to_sell").alias("_days"),
        F.min("days_to_sell").alias("min_days"),
        F.max("days_to_sell").alias("max_days"),
        F.sum("sale_price").alias("_price"),
    )
    return g.select(
        "category_name",
        "breed_name",
        "total_sold",
        div_round(F.col("_days"), F.col("total_sold"), 1).alias("avg_days_to_sell"),
        "min_days",
        "max_days",
        div_round(F.col("_price"), F.col("total_sold"), 2).alias("avg_sale_price"),
    ).orderBy(F.col("avg_days_to_sell").desc(), F.col("breed_name").asc())


def _revenue_order(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("total_revenue").desc(),
        F.col("shipping_country").asc_nulls_first(),
        F.col("payment_method").asc_nulls_first(),
    )


def country_payment_revenue(wh: Warehouse) -> DataFrame:
    """Revenue per shipping country and payment method driven by pet sales:
    product revenue joins with plain equality, so product-only groups are
    absent and a NULL country gets no product revenue."""
    pet = wh.read("fact_pet_sales").groupBy("shipping_country", "payment_method").agg(
        F.count_distinct("order_code").alias("orders"), money_sum("sale_price").alias("pet_revenue")
    )
    product = wh.read("fact_product_sales").groupBy("shipping_country", "payment_method").agg(
        money_sum("line_total").alias("_product")
    )
    p2 = product.select(
        F.col("shipping_country").alias("_c"), F.col("payment_method").alias("_m"), "_product"
    )
    j = pet.join(
        p2,
        (pet["shipping_country"] == p2["_c"]) & (pet["payment_method"] == p2["_m"]),
        "left",
    )
    out = j.select(
        "shipping_country",
        "payment_method",
        "orders",
        "pet_revenue",
        F.coalesce("_product", F.lit(0)).cast("decimal(38,2)").alias("product_revenue"),
    ).withColumn(
        "total_revenue", (F.col("pet_revenue") + F.col("product_revenue")).cast("decimal(38,2)")
    )
    return _revenue_order(out)


def country_payment_complete(wh: Warehouse) -> DataFrame:
    """Revenue per shipping country and payment method over both facts,
    product-only and NULL-country groups included."""
    pet = wh.read("fact_pet_sales").select(
        "order_code", "shipping_country", "payment_method",
        F.col("sale_price").alias("_pet"), F.lit(None).cast("decimal(12,2)").alias("_product"),
    )
    product = wh.read("fact_product_sales").select(
        "order_code", "shipping_country", "payment_method",
        F.lit(None).cast("decimal(10,2)").alias("_pet"), F.col("line_total").alias("_product"),
    )
    g = pet.unionByName(product).groupBy("shipping_country", "payment_method").agg(
        F.count_distinct("order_code").alias("orders"),
        F.coalesce(money_sum("_pet"), F.lit(0)).cast("decimal(38,2)").alias("pet_revenue"),
        F.coalesce(money_sum("_product"), F.lit(0)).cast("decimal(38,2)").alias("product_revenue"),
    )
    out = g.withColumn(
        "total_revenue", (F.col("pet_revenue") + F.col("product_revenue")).cast("decimal(38,2)")
    )
    return _revenue_order(out)


def tag_influence(wh: Warehouse) -> DataFrame:
    """Per tag: sold pets carrying it, average and total sale price and
    average days to sell; a sale counts fully under each tag of its pet."""
    f = wh.read("fact_pet_sales").join(wh.read("bridge_pet_tag"), "pet_key")
    g = f.groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("pets_sold"),
        money_sum("sale_price").alias("total_revenue"),
        F.sum("days_to_sell").alias("_days"),
        F.count("days_to_sell").alias("_days_n"),
    )
    return g.select(
        "tag_name",
        "pets_sold",
        div_round(F.col("total_revenue"), F.col("pets_sold"), 2).alias("avg_sale_price"),
        "total_revenue",
        div_round(F.col("_days"), F.col("_days_n"), 1).alias("avg_days_to_sell"),
    ).orderBy(F.col("avg_sale_price").desc(), F.col("tag_name").asc())


def revenue_rollup(wh: Warehouse) -> DataFrame:
    """Pet and product revenue per month with quarter, year and grand-total
    subtotals; ``level`` 0 is a month, 3 the grand total."""
    pet = wh.read("fact_pet_sales").select(
        "date_key", F.col("sale_price").alias("_pet"), F.lit(None).cast("decimal(12,2)").alias("_product")
    )
    product = wh.read("fact_product_sales").select(
        "date_key", F.lit(None).cast("decimal(10,2)").alias("_pet"), F.col("line_total").alias("_product")
    )
    # a row for each day is left before the calendar and the four levels
    daily = pet.unionByName(product).groupBy("date_key").agg(
        money_sum("_pet").alias("_pet"), money_sum("_product").alias("_product")
    )
    f = daily.join(
        _dates(wh).select("date_key", "year", "quarter", "month_num"), "date_key"
    )
    g = f.rollup("year", "quarter", "month_num").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(money_sum("_pet"), F.lit(0)).cast("decimal(38,2)").alias("pet_revenue"),
        F.coalesce(money_sum("_product"), F.lit(0)).cast("decimal(38,2)").alias("product_revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return g.select(
        level.cast("int").alias("level"),
        "year",
        "quarter",
        "month_num",
        "pet_revenue",
        "product_revenue",
        (F.col("pet_revenue") + F.col("product_revenue")).cast("decimal(38,2)").alias("total_revenue"),
    ).orderBy("level", "year", "quarter", "month_num")


def price_sell_time_corr(wh: Warehouse) -> DataFrame:
    """Per breed: Pearson correlation of sale price and days to sell; NULL
    with fewer than two sales or a constant price or constant days."""
    f = (
        wh.read("fact_pet_sales")
        .filter(F.col("days_to_sell").isNotNull())
        .join(wh.read("dim_breed").select("breed_key", "breed_name"), "breed_key")
    )
    x = F.col("sale_price").cast("double")
    y = F.col("days_to_sell").cast("double")
    g = f.groupBy("breed_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(x, y).alias("_r"),
        (F.min("sale_price") < F.max("sale_price")).alias("_vx"),
        (F.min("days_to_sell") < F.max("days_to_sell")).alias("_vy"),
    )
    return g.select(
        "breed_name",
        "n",
        F.when((F.col("n") >= 2) & F.col("_vx") & F.col("_vy"), F.col("_r")).alias("corr"),
    )


def _sold_items(wh: Warehouse, last_keys: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Each sale, of those up to ``last_keys`` if given, with its item's code; and
    each day on which a customer version has sales, with the version's location.

    A version has far fewer days than sales, so what depends on both is looked up
    for the days and meets the sales once, by ``customer_key`` and ``date_key``."""
    loaded = wh.read("dim_customer").select(
        "customer_key",
        F.col("email").alias("customer_email"),
        F.col("city").alias("loaded_city"),
        F.col("country").alias("loaded_country"),
    )
    sales, days = [], []
    for item in ("pet", "product"):
        fact = wh.read(f"fact_{item}_sales")
        if last_keys is not None:
            fact = fact.where(F.col(f"{item}_sale_key") <= last_keys[f"fact_{item}_sales"])
        items = broadcast_small(wh.read(f"dim_{item}").select(f"{item}_key", F.col(f"{item}_code").alias("item_code")))
        sales.append(fact.join(items, f"{item}_key").select(F.lit(item).alias("fact"), "order_code", "item_code", "customer_key", "date_key"))
        days.append(fact.select("customer_key", "date_key"))
    located = (
        days[0]
        .unionByName(days[1])
        .distinct()
        .join(loaded, "customer_key")
        .join(_dates(wh).select("date_key", F.col("full_date").alias("_order_date")), "date_key")
    )
    return sales[0].unionByName(sales[1]), located


def scd2_as_of_join(wh: Warehouse) -> DataFrame:
    """Each sale with the customer's location valid on the order date beside
    the version the fact was loaded with."""
    versions = wh.read("dim_customer").withColumnRenamed("email", "customer_email")
    sales, days = _sold_items(wh)
    days = as_of(days, versions, "customer_email", "_order_date", columns=["city", "country"], few_a_day=True)
    return sales.join(days, ["customer_key", "date_key"]).select(
        "fact",
        "order_code",
        "item_code",
        "customer_email",
        "as_of_valid_from",
        "as_of_city",
        "as_of_country",
        "loaded_city",
        "loaded_country",
    )


def restated_sales(wh: Warehouse, before: DataFrame, last_keys: dict[str, int]) -> DataFrame:
    """Sales stored up to ``last_keys`` whose customer lived elsewhere on the
    order date than the earlier customer dimension ``before`` said.  A customer
    without a version on that day has no city and no country."""
    sales, days = _sold_items(wh, last_keys)
    for when, dim in (("before", before), ("after", wh.read("dim_customer"))):
        versions = dim.withColumnRenamed("email", "customer_email")
        days = as_of(days, versions, "customer_email", "_order_date", f"{when}_", ["city", "country"], few_a_day=True)
    moved = [~F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}")) for c in ("city", "country")]
    return sales.join(days.where(moved[0] | moved[1]), ["customer_key", "date_key"]).select(
        "fact",
        "order_code",
        "item_code",
        "customer_email",
        *[F.col(f"{when}_{c}").alias(f"{c}_{when}") for when in ("before", "after") for c in ("city", "country")],
        "loaded_city",
        "loaded_country",
    )


def warehouse_incremental(wh: Warehouse) -> DataFrame:
    """Every fact row with the customer version it references."""
    dim = wh.read("dim_customer").select(
        "customer_key", F.col("email").alias("customer_email"), F.col("valid_from").alias("customer_valid_from")
    )
    pet = wh.read("fact_pet_sales").join(wh.read("dim_pet").select("pet_key", "pet_code"), "pet_key").select(
        F.lit("pet").alias("fact"),
        "order_code",
        F.col("pet_code").alias("item_code"),
        "customer_key",
        F.col("sale_price").cast("decimal(10,2)").alias("amount"),
    )
    product = (
        wh.read("fact_product_sales")
        .join(wh.read("dim_product").select("product_key", "product_code"), "product_key")
        .select(
            F.lit("product").alias("fact"),
            "order_code",
            F.col("product_code").alias("item_code"),
            "customer_key",
            F.col("line_total").cast("decimal(10,2)").alias("amount"),
        )
    )
    return pet.unionByName(product).join(dim, "customer_key").select(
        "fact", "order_code", "item_code", "customer_email", "customer_valid_from", "amount"
    )


# ------------------------------------------------------------ ready-made jobs


def _oltp(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_operational(spark, layers.operational(spark, folder))


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, layers.warehouse_single(spark, folder))


def _wh_replayed(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, layers.warehouse_replayed(spark, folder))


def run_top_breeds(spark: SparkSession, folder: str) -> DataFrame:
    return top_breeds(_oltp(spark, folder))


def run_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue(_oltp(spark, folder))


def customer_cohorts(oltp: dict[str, DataFrame]) -> DataFrame:
    """Per month of first order and month since: how many of those customers
    ordered again, how often and for how much; cancelled orders don't count."""
    lines = oltp["order_pet"].select("order_code", F.col("sale_price").cast("decimal(38,2)").alias("amount")).unionByName(
        oltp["order_product"].select("order_code", (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("amount"))
    )
    per_order = lines.groupBy("order_code").agg(F.sum("amount").alias("amount"))
    monthly = (
        oltp["order"].where("status != 'cancelled'")
        .join(per_order, "order_code", "left")
        .groupBy("customer_email", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("order_code").alias("orders"), F.sum("amount").alias("amount"))
    )
    first = monthly.groupBy("customer_email").agg(F.min("month").alias("cohort_month"))
    cohorts = (
        monthly.join(first, "customer_email")
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count("month").alias("customers"), F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        # everyone of a cohort ordered in its first month
        F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since")).alias("cohort_size"),
        "customers",
        "orders",
        F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def run_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohorts(_oltp(spark, folder))


def run_warehouse_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    path = layers.warehouse_replayed(spark, folder)
    return changed_months(Warehouse(spark, path), layers.keys_before_last_refresh(path))


def run_warehouse_rerun_audit(spark: SparkSession, folder: str) -> DataFrame:
    return rerun_audit(
        spark, layers.operational(spark, folder), read_table(spark, folder, "shoppers"), fresh_path(spark, "warehouse-rerun")
    )


def run_monthly_revenue_exact(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_exact(_oltp(spark, folder))


def run_mixed_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    return mixed_order_customers(_oltp(spark, folder))


def run_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    return product_categories(_oltp(spark, folder))


def run_inventory_status(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_status(_oltp(spark, folder))


def run_tag_prices(spark: SparkSession, folder: str) -> DataFrame:
    return tag_prices(_oltp(spark, folder))


def run_quarterly_category_share(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly_category_share(_wh(spark, folder))


def run_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers(_wh_replayed(spark, folder))


def run_supplier_country_trend(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_country_trend(_wh(spark, folder))


def run_sell_time_by_breed(spark: SparkSession, folder: str) -> DataFrame:
    return sell_time_by_breed(_wh(spark, folder))


def run_country_payment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return country_payment_revenue(_wh(spark, folder))


def run_country_payment_complete(spark: SparkSession, folder: str) -> DataFrame:
    return country_payment_complete(_wh(spark, folder))


def run_tag_influence(spark: SparkSession, folder: str) -> DataFrame:
    return tag_influence(_wh(spark, folder))


def run_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_rollup(_wh(spark, folder))


def run_price_sell_time_corr(spark: SparkSession, folder: str) -> DataFrame:
    return price_sell_time_corr(_wh(spark, folder))


def run_lifetime_spend_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime_spend_all_versions(_wh_replayed(spark, folder))


def run_scd2_as_of_join(spark: SparkSession, folder: str) -> DataFrame:
    return scd2_as_of_join(_wh_replayed(spark, folder))


def run_warehouse_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_incremental(_wh_replayed(spark, folder))


# ------------------------------------------------------ reference SQL (DuckDB)

def _round_sql(num: str, den: str, places: int, num_scale: int) -> str:
    """``num / den`` rounded half away from zero in integer arithmetic;
    ``num`` has ``num_scale`` decimals, ``den`` is an integer count."""
    n = f"CAST(({num}) * {10 ** (num_scale + places)} AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT) * {10 ** num_scale}"
    q = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    return f"CASE WHEN ({den}) <> 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * {1 / 10 ** places:.{places}f} AS DECIMAL(38,{places})) END"


def _oltp_sql(select: str) -> str:
    return "WITH " + OPERATIONAL_TABLES_SQL + ",\n" + select


_PER_ORDER_SQL = """
per_order AS (
    SELECT o.order_code, o.customer_email, o.order_date,
           p.pet_lines, p.pet_sum, q.product_lines, q.product_sum
    FROM "order" o
    LEFT JOIN (SELECT order_code, count(*) AS pet_lines, sum(sale_price) AS pet_sum
               FROM order_pet GROUP BY order_code) p ON p.order_code = o.order_code
    LEFT JOIN (SELECT order_code, count(*) AS product_lines, sum(quantity * unit_price) AS product_sum
               FROM order_product GROUP BY order_code) q ON q.order_code = o.order_code
    WHERE o.status <> 'cancelled'
)
"""

TOP_BREEDS_SQL = _oltp_sql(
    f"""
g AS (
    SELECT b.breed_name, b.category_name, count(*) AS pets_sold, sum(op.sale_price) AS total_revenue
    FROM order_pet op
    JOIN "order" o ON o.order_code = op.order_code
    JOIN pet p ON p.pet_code = op.pet_code
    JOIN breed b ON b.breed_name = p.breed_name
    WHERE o.status IN ('delivered', 'shipped', 'processing')
    GROUP BY b.breed_name, b.category_name
)
SELECT breed_name, category_name, CAST(pets_sold AS BIGINT) AS pets_sold,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
       {_round_sql('total_revenue', 'pets_sold', 2, 2)} AS avg_sale_price
FROM g ORDER BY total_revenue DESC, breed_name LIMIT 5
"""
)


def _monthly_sql(paired: bool) -> str:
    pet = "coalesce(pet_sum, 0)"
    product = "coalesce(product_sum, 0)"
    if paired:
        pet += " * greatest(coalesce(product_lines, 0), 1)"
        product += " * greatest(coalesce(pet_lines, 0), 1)"
    return _oltp_sql(
        _PER_ORDER_SQL
        + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum({pet}) AS DECIMAL(38,2)) AS pet_revenue,
       CAST(sum({product}) AS DECIMAL(38,2)) AS product_revenue,
       CAST(sum({pet}) + sum({product}) AS DECIMAL(38,2)) AS total_revenue
FROM per_order GROUP BY 1 ORDER BY 1
"""
    )


MONTHLY_REVENUE_SQL = _monthly_sql(True)
MONTHLY_REVENUE_EXACT_SQL = _monthly_sql(False)

CUSTOMER_COHORTS_SQL = _oltp_sql(
    """
sold AS (
    SELECT order_code, customer_email, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM "order" WHERE status != 'cancelled'
),
cohort AS (SELECT customer_email, min(month) AS cohort_month FROM sold GROUP BY customer_email),
lines AS (
    SELECT order_code, sale_price AS amount FROM order_pet
    UNION ALL SELECT order_code, quantity * unit_price FROM order_product
),
amounts AS (SELECT order_code, sum(amount) AS amount FROM lines GROUP BY order_code)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
       (SELECT count(*) FROM cohort c WHERE c.cohort_month = h.cohort_month) AS cohort_size,
       count(DISTINCT customer_email) AS customers, count(*) AS orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue
FROM sold JOIN cohort h USING (customer_email) LEFT JOIN amounts USING (order_code)
GROUP BY cohort_month, month
"""
)

MIXED_ORDER_CUSTOMERS_SQL = _oltp_sql(
    _PER_ORDER_SQL
    + """
SELECT c.email, c.first_name || ' ' || c.last_name AS full_name, c.country,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(pet_sum * product_lines) AS DECIMAL(38,2)) AS pet_spend,
       CAST(sum(product_sum * pet_lines) AS DECIMAL(38,2)) AS product_spend
FROM per_order o JOIN customer c ON c.email = o.customer_email
WHERE pet_lines > 0 AND product_lines > 0
GROUP BY c.email, c.first_name, c.last_name, c.country
ORDER BY pet_spend + product_spend DESC, c.email
"""
)

PRODUCT_CATEGORIES_SQL = _oltp_sql(
    """
SELECT p.category_name,
       CAST(count(DISTINCT op.order_code) AS BIGINT) AS orders_containing,
       CAST(sum(op.quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(op.quantity * op.unit_price) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(DISTINCT op.product_code) AS BIGINT) AS distinct_products_sold
FROM order_product op
JOIN "order" o ON o.order_code = op.order_code
JOIN product p ON p.product_code = op.product_code
WHERE o.status <> 'cancelled'
GROUP BY p.category_name
ORDER BY total_revenue DESC, p.category_name
"""
)

INVENTORY_STATUS_SQL = _oltp_sql(
    f"""
g AS (
    SELECT b.category_name,
           count(*) FILTER (WHERE p.status = 'available') AS available,
           count(*) FILTER (WHERE p.status = 'pending') AS pending,
           count(*) FILTER (WHERE p.status = 'sold') AS sold,
           count(*) AS total_listed, sum(p.price) AS price_sum
    FROM pet p JOIN breed b ON b.breed_name = p.breed_name
    GROUP BY b.category_name
)
SELECT category_name, CAST(available AS BIGINT) AS available, CAST(pending AS BIGINT) AS pending,
       CAST(sold AS BIGINT) AS sold, CAST(total_listed AS BIGINT) AS total_listed,
       {_round_sql('price_sum', 'total_listed', 2, 2)} AS avg_listed_price
FROM g ORDER BY total_listed DESC, category_name
"""
)

TAG_PRICES_SQL = _oltp_sql(
    f"""
g AS (
    SELECT t.tag_name, count(DISTINCT t.pet_code) AS pets_with_tag,
           count(DISTINCT op.order_code) AS times_sold, count(op.sale_price) AS sales,
           sum(op.sale_price) AS total_revenue
    FROM pet_tag t JOIN pet p ON p.pet_code = t.pet_code
    LEFT JOIN order_pet op ON op.pet_code = t.pet_code
    GROUP BY t.tag_name
)
SELECT tag_name, CAST(pets_with_tag AS BIGINT) AS pets_with_tag, CAST(times_sold AS BIGINT) AS times_sold,
       {_round_sql('total_revenue', 'sales', 2, 2)} AS avg_sale_price,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue
FROM g ORDER BY avg_sale_price DESC NULLS LAST, tag_name
"""
)

REPORT_SQL = {
    "top_breeds": "TOP_BREEDS_SQL",
    "monthly_revenue": "MONTHLY_REVENUE_SQL",
    "monthly_revenue_exact": "MONTHLY_REVENUE_EXACT_SQL",
    "mixed_order_customers": "MIXED_ORDER_CUSTOMERS_SQL",
    "product_categories": "PRODUCT_CATEGORIES_SQL",
    "inventory_status": "INVENTORY_STATUS_SQL",
    "tag_prices": "TAG_PRICES_SQL",
}


def _wh_report_sql(select: str) -> str:
    from wareloom.plans.warehouse import WAREHOUSE_TABLES_SQL

    return "WITH " + WAREHOUSE_TABLES_SQL + ",\n" + select


QUARTERLY_CATEGORY_SHARE_SQL = _wh_report_sql(
    f"""
g AS (
    SELECT d.year, d.quarter, c.category_name, count(*) AS pets_sold, sum(f.sale_price) AS total_revenue
    FROM fact_pet_sales f
    JOIN dim_date d ON d.date_key = f.date_key
    JOIN dim_pet p ON p.pet_key = f.pet_key
    JOIN dim_breed b ON b.breed_key = p.breed_key
    JOIN dim_category c ON c.category_key = b.category_key
    GROUP BY d.year, d.quarter, c.category_name
),
s AS (SELECT *, sum(total_revenue) OVER (PARTITION BY year, quarter) AS quarter_total FROM g)
SELECT year, quarter, category_name, CAST(pets_sold AS BIGINT) AS pets_sold,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
       {_round_sql('total_revenue', 'pets_sold', 2, 2)} AS avg_price,
       CASE WHEN quarter_total <> 0 THEN
           CAST(CAST(sign(total_revenue) * ((2 * abs(CAST(total_revenue * 100000 AS HUGEINT))
                + CAST(quarter_total * 100 AS HUGEINT)) // (2 * CAST(quarter_total * 100 AS HUGEINT)))
                AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) END AS pct_of_quarter_revenue
FROM s ORDER BY year, quarter, total_revenue DESC, category_name
"""
)

SUPPLIER_COUNTRY_TREND_SQL = _wh_report_sql(
    """
x AS (SELECT 1)
SELECT d.year, d.month_name, d.month_num, s.country AS supplier_country,
       CAST(count(DISTINCT f.order_code) AS BIGINT) AS orders,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(sum(f.line_total) AS DECIMAL(38,2)) AS revenue
FROM fact_product_sales f
JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_supplier s ON s.supplier_key = f.supplier_key
GROUP BY d.year, d.month_num, d.month_name, s.country
ORDER BY d.year, d.month_num, revenue DESC, supplier_country
"""
)

SELL_TIME_BY_BREED_SQL = _wh_report_sql(
    f"""
g AS (
    SELECT c.category_name, b.breed_name, count(*) AS total_sold, sum(f.days_to_sell) AS days,
           min(f.days_to_sell) AS min_days, max(f.days_to_sell) AS max_days, sum(f.sale_price) AS price
    FROM fact_pet_sales f
    JOIN dim_pet p ON p.pet_key = f.pet_key
    JOIN dim_breed b ON b.breed_key = p.breed_key
    JOIN dim_category c ON c.category_key = b.category_key
    WHERE f.days_to_sell IS NOT NULL
    GROUP BY c.category_name, b.breed_name
)
SELECT category_name, breed_name, CAST(total_sold AS BIGINT) AS total_sold,
       {_round_sql('days', 'total_sold', 1, 0)} AS avg_days_to_sell,
       min_days, max_days, {_round_sql('price', 'total_sold', 2, 2)} AS avg_sale_price
FROM g ORDER BY avg_days_to_sell DESC, breed_name
"""
)

COUNTRY_PAYMENT_REVENUE_SQL = _wh_report_sql(
    """
pet_groups AS (
    SELECT shipping_country, payment_method, count(DISTINCT order_code) AS orders,
           sum(sale_price) AS pet_revenue
    FROM fact_pet_sales GROUP BY shipping_country, payment_method
),
product_groups AS (
    SELECT shipping_country, payment_method, sum(line_total) AS product_revenue
    FROM fact_product_sales GROUP BY shipping_country, payment_method
)
SELECT p.shipping_country, p.payment_method, CAST(p.orders AS BIGINT) AS orders,
       CAST(p.pet_revenue AS DECIMAL(38,2)) AS pet_revenue,
       CAST(coalesce(q.product_revenue, 0) AS DECIMAL(38,2)) AS product_revenue,
       CAST(p.pet_revenue + coalesce(q.product_revenue, 0) AS DECIMAL(38,2)) AS total_revenue
FROM pet_groups p LEFT JOIN product_groups q
  ON q.shipping_country = p.shipping_country AND q.payment_method = p.payment_method
ORDER BY total_revenue DESC, p.shipping_country NULLS FIRST, p.payment_method NULLS FIRST
"""
)

COUNTRY_PAYMENT_COMPLETE_SQL = _wh_report_sql(
    """
u AS (
    SELECT order_code, shipping_country, payment_method, sale_price AS pet, NULL AS product FROM fact_pet_sales
    UNION ALL
    SELECT order_code, shipping_country, payment_method, NULL, line_total FROM fact_product_sales
)
SELECT shipping_country, payment_method, CAST(count(DISTINCT order_code) AS BIGINT) AS orders,
       CAST(coalesce(sum(pet), 0) AS DECIMAL(38,2)) AS pet_revenue,
       CAST(coalesce(sum(product), 0) AS DECIMAL(38,2)) AS product_revenue,
       CAST(coalesce(sum(pet), 0) + coalesce(sum(product), 0) AS DECIMAL(38,2)) AS total_revenue
FROM u GROUP BY shipping_country, payment_method
ORDER BY total_revenue DESC, shipping_country NULLS FIRST, payment_method NULLS FIRST
"""
)

TAG_INFLUENCE_SQL = _wh_report_sql(
    f"""
g AS (
    SELECT t.tag_name, count(*) AS pets_sold, sum(f.sale_price) AS total_revenue,
           sum(f.days_to_sell) AS days, count(f.days_to_sell) AS days_n
    FROM fact_pet_sales f JOIN bridge_pet_tag t ON t.pet_key = f.pet_key
    GROUP BY t.tag_name
)
SELECT tag_name, CAST(pets_sold AS BIGINT) AS pets_sold,
       {_round_sql('total_revenue', 'pets_sold', 2, 2)} AS avg_sale_price,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
       {_round_sql('days', 'days_n', 1, 0)} AS avg_days_to_sell
FROM g ORDER BY avg_sale_price DESC, tag_name
"""
)

REVENUE_ROLLUP_SQL = _wh_report_sql(
    """
u AS (
    SELECT d.year, d.quarter, d.month_num, f.sale_price AS pet, NULL AS product
    FROM fact_pet_sales f JOIN dim_date d ON d.date_key = f.date_key
    UNION ALL
    SELECT d.year, d.quarter, d.month_num, NULL, f.line_total
    FROM fact_product_sales f JOIN dim_date d ON d.date_key = f.date_key
)
SELECT CAST(CASE grouping(year, quarter, month_num) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       year, quarter, month_num,
       CAST(coalesce(sum(pet), 0) AS DECIMAL(38,2)) AS pet_revenue,
       CAST(coalesce(sum(product), 0) AS DECIMAL(38,2)) AS product_revenue,
       CAST(coalesce(sum(pet), 0) + coalesce(sum(product), 0) AS DECIMAL(38,2)) AS total_revenue
FROM u GROUP BY ROLLUP (year, quarter, month_num)
ORDER BY level, year, quarter, month_num
"""
)

PRICE_SELL_TIME_CORR_SQL = _wh_report_sql(
    """
g AS (
    SELECT b.breed_name, count(*) AS n, corr(CAST(f.sale_price AS DOUBLE), CAST(f.days_to_sell AS DOUBLE)) AS r,
           min(f.sale_price) < max(f.sale_price) AS vx, min(f.days_to_sell) < max(f.days_to_sell) AS vy
    FROM fact_pet_sales f
    JOIN dim_pet p ON p.pet_key = f.pet_key
    JOIN dim_breed b ON b.breed_key = p.breed_key
    WHERE f.days_to_sell IS NOT NULL
    GROUP BY b.breed_name
)
SELECT breed_name, CAST(n AS BIGINT) AS n, CASE WHEN n >= 2 AND vx AND vy THEN r END AS corr FROM g
"""
)

REPORT_SQL.update(
    {
        "quarterly_category_share": "QUARTERLY_CATEGORY_SHARE_SQL",
        "supplier_country_trend": "SUPPLIER_COUNTRY_TREND_SQL",
        "sell_time_by_breed": "SELL_TIME_BY_BREED_SQL",
        "country_payment_revenue": "COUNTRY_PAYMENT_REVENUE_SQL",
        "country_payment_complete": "COUNTRY_PAYMENT_COMPLETE_SQL",
        "tag_influence": "TAG_INFLUENCE_SQL",
        "revenue_rollup": "REVENUE_ROLLUP_SQL",
        "price_sell_time_corr": "PRICE_SELL_TIME_CORR_SQL",
    }
)


def _replayed_facts_sql() -> str:
    """Facts of the two replayed refreshes, each with the (email,
    valid_from) of the customer version it references."""
    from wareloom.plans.warehouse import CALENDAR_END, CALENDAR_START, customer_history_sql

    first = "2026-01-01"
    in_calendar = f"CAST(o.order_date AS DATE) BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'"
    return f""",
{customer_history_sql("first_history", "2025-12-31")},
lines AS (
    SELECT 'pet' AS fact, op.order_code, op.pet_code AS item_code, op.sale_price AS amount,
           o.customer_email, o.landed_at, CAST(o.order_date AS DATE) AS order_day
    FROM order_pet op
    JOIN "order" o ON o.order_code = op.order_code
    JOIN dim_pet dp ON dp.pet_code = op.pet_code
    WHERE {in_calendar}
    UNION ALL
    SELECT 'product', op.order_code, op.product_code, CAST(op.quantity * op.unit_price AS DECIMAL(10,2)),
           o.customer_email, o.landed_at, CAST(o.order_date AS DATE)
    FROM order_product op
    JOIN "order" o ON o.order_code = op.order_code
    JOIN dim_product dp ON dp.product_code = op.product_code
    WHERE {in_calendar}
),
first_run AS (
    SELECT l.*, h.valid_from AS customer_valid_from
    FROM lines l JOIN first_history h ON h.email = l.customer_email AND h.is_current
    WHERE l.landed_at < TIMESTAMP '{first}'
),
second_run AS (
    SELECT l.*, h.valid_from AS customer_valid_from
    FROM lines l JOIN dim_customer h ON h.email = l.customer_email AND h.is_current
    WHERE NOT EXISTS (SELECT 1 FROM first_run f
                      WHERE f.fact = l.fact AND f.order_code = l.order_code AND f.item_code = l.item_code)
),
replayed AS (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
"""


WAREHOUSE_INCREMENTAL_SQL = _wh_report_sql(
    "x AS (SELECT 1)" + _replayed_facts_sql() + """
SELECT fact, order_code, item_code, customer_email, customer_valid_from, CAST(amount AS DECIMAL(10,2)) AS amount
FROM replayed
"""
)


def _spenders_sql(by_version: bool) -> str:
    key = "r.customer_email, r.customer_valid_from" if by_version else "r.customer_email"
    join = (
        "JOIN dim_customer c ON c.email = s.customer_email AND c.valid_from = s.customer_valid_from AND c.is_current"
        if by_version
        else "JOIN dim_customer c ON c.email = s.customer_email AND c.is_current"
    )
    cols = "customer_email, customer_valid_from" if by_version else "customer_email"
    return _wh_report_sql(
        "x AS (SELECT 1)" + _replayed_facts_sql() + f""",
spend AS (
    SELECT {key.replace('r.', '')},
           coalesce(sum(amount) FILTER (WHERE fact = 'pet'), 0) AS pet_revenue,
           coalesce(sum(amount) FILTER (WHERE fact = 'product'), 0) AS product_revenue,
           count(*) FILTER (WHERE fact = 'pet') AS pets_bought,
           count(*) FILTER (WHERE fact = 'product') AS product_line_items
    FROM replayed r GROUP BY {cols}
)
SELECT c.email, c.first_name || ' ' || c.last_name AS full_name, c.country,
       CAST(s.pet_revenue AS DECIMAL(38,2)) AS pet_revenue,
       CAST(s.product_revenue AS DECIMAL(38,2)) AS product_revenue,
       CAST(s.pet_revenue + s.product_revenue AS DECIMAL(38,2)) AS total_lifetime_spend,
       CAST(s.pets_bought AS BIGINT) AS pets_bought, CAST(s.product_line_items AS BIGINT) AS product_line_items
FROM spend s {join}
ORDER BY total_lifetime_spend DESC, c.email
LIMIT 10
"""
    )


TOP_CUSTOMERS_SQL = _spenders_sql(True)
LIFETIME_SPEND_ALL_VERSIONS_SQL = _spenders_sql(False)

SCD2_AS_OF_JOIN_SQL = _wh_report_sql(
    "x AS (SELECT 1)" + _replayed_facts_sql() + """
SELECT r.fact, r.order_code, r.item_code, r.customer_email,
       a.valid_from AS as_of_valid_from, a.city AS as_of_city, a.country AS as_of_country,
       l.city AS loaded_city, l.country AS loaded_country
FROM replayed r
JOIN dim_customer l ON l.email = r.customer_email AND l.valid_from = r.customer_valid_from
LEFT JOIN dim_customer a ON a.email = r.customer_email AND a.valid_from <= r.order_day
                        AND (a.valid_to IS NULL OR r.order_day <= a.valid_to)
"""
)

REPORT_SQL.update(
    {
        "warehouse_incremental": "WAREHOUSE_INCREMENTAL_SQL",
        "top_customers": "TOP_CUSTOMERS_SQL",
        "lifetime_spend_all_versions": "LIFETIME_SPEND_ALL_VERSIONS_SQL",
        "scd2_as_of_join": "SCD2_AS_OF_JOIN_SQL",
    }
)
