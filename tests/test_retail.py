"""Shop load, warehouse refresh and reports on the tiny fixture."""

import datetime as dt
import glob
import os
import re
import shutil
import tempfile
from decimal import Decimal as M

import pytest
from pyspark.sql import functions as F

from wareloom.plans import reports as R
from wareloom.plans import retail_load as RL
from wareloom.plans import shop_queries
from wareloom.plans import warehouse as W
from wareloom.session import cut_lineage
from tests.retail_fixture import sources


@pytest.fixture(scope="module")
def loaded(spark):
    path = tempfile.mkdtemp(prefix="oltp-") + "/oltp"
    RL.load(spark, sources(spark), path)
    return path


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_load_counts_and_rejects(spark, loaded):
    counts = _counts(RL.audit(spark, loaded))
    assert counts == {
        "category": 2, "breed": 3, "supplier": 2, "product": 3, "pet": 3, "pet_tag": 4,
        "customer": 3, "order": 5, "order_pet": 4, "order_product": 3,
    }
    rej = sorted(tuple(r) for r in RL.read_rejects(spark, loaded).collect())
    assert ("products", "SKU-3", "shared_email") in rej
    assert ("products", "SKU-4", "not_null") in rej
    assert ("pets", "P5", "range") in rej and rej.count(("pets", "P5", "range")) == 1
    assert ("pets", "P6", "length") in rej
    assert ("pets", "P7", "reference") in rej
    assert ("shop_orders", "O4", "reference") in rej
    assert ("shop_orders", "O5", "domain") in rej
    assert ("order_lines", "O9/SKU-1", "reference") in rej
    assert ("order_lines", "O3/SKU-2", "range") in rej
    assert ("order_lines", "O6/SKU-6", "not_null") in rej
    assert ("order_lines", "O7/SKU-000000", "reference") in rej
    assert not any(r[1] == "P1" for r in rej)


def test_kept_rows(spark, loaded):
    t = RL.read_operational(spark, loaded)
    assert t["pet"].filter("pet_code = 'P1'").first()["price"] == M("100.00")
    assert t["order"].filter("order_code = 'O1'").first()["status"] == "delivered"
    assert t["customer"].filter("email = 'ann@x'").first()["city"] == "Oslo"
    assert sorted(r[0] for r in t["pet_tag"].filter("pet_code = 'P1'").select("tag_name").collect()) == ["big", "calm"]


def test_rerun_changes_nothing(spark, loaded):
    before = _counts(RL.audit(spark, loaded))
    RL.load(spark, sources(spark), loaded)
    assert _counts(RL.audit(spark, loaded)) == before


def test_strict_mode_blocks_dirty_tables(spark):
    path = tempfile.mkdtemp(prefix="strict-") + "/oltp"
    with pytest.raises(RL.LoadRejected):
        RL.load(spark, sources(spark), path, strict=True)
    assert _counts(RL.audit_existing(spark, path)) == {"category": 2, "breed": 3, "customer": 3}


def test_strict_mode_blocks_tables_that_refer_to_blocked_ones():
    assert RL.blocked_tables(set()) == set()
    assert RL.blocked_tables({"pets"}) == {"pet", "pet_tag", "order_pet"}
    assert RL.blocked_tables({"shoppers"}) == {"customer", "order", "order_pet", "order_product"}


@pytest.fixture(scope="module")
def warehouse(spark, loaded):
    path = tempfile.mkdtemp(prefix="wh-") + "/wh"
    shoppers = sources(spark)["shoppers"]
    W.refresh(spark, loaded, shoppers, path, run_date="2024-01-01")
    return W.Warehouse(spark, path)


def test_warehouse_counts_and_rerun(spark, loaded, warehouse):
    counts = _counts(warehouse.counts())
    assert counts["dim_date"] == 1461
    assert counts["dim_customer"] == 4
    assert counts["fact_pet_sales"] == 4 and counts["fact_product_sales"] == 3
    keys_before = sorted(tuple(r) for r in warehouse.read("dim_pet").collect())
    W.refresh(spark, loaded, sources(spark)["shoppers"], warehouse.path, run_date="2024-01-01")
    assert _counts(warehouse.counts()) == counts
    assert sorted(tuple(r) for r in warehouse.read("dim_pet").collect()) == keys_before


def test_fact_uses_current_customer(spark, warehouse):
    dim = warehouse.read("dim_customer")
    cur = dim.filter("email = 'ann@x' and is_current").first()
    assert cur["city"] == "Bergen" and cur["valid_from"] == dt.date(2023, 6, 1)
    o1 = warehouse.read("fact_pet_sales").filter("order_code = 'O1'").first()
    assert o1["customer_key"] == cur["customer_key"]
    assert o1["days_to_sell"] == (dt.date(2023, 2, 1) - dt.date(2023, 1, 1)).days


def test_reports(spark, loaded, warehouse):
    t = RL.read_operational(spark, loaded)
    monthly = {r["month"]: r for r in R.monthly_revenue(t).collect()}
    exact = {r["month"]: r for r in R.monthly_revenue_exact(t).collect()}
    feb = dt.date(2023, 2, 1)
    # O1 holds one pet and two product lines: the pet counts twice
    assert monthly[feb]["pet_revenue"] == M("190.00") and exact[feb]["pet_revenue"] == M("95.00")
    assert monthly[feb]["total_orders"] == 1
    top = R.top_breeds(t).collect()
    assert [r["breed_name"] for r in top] == ["Ragdoll", "Husky"]
    tags = R.tag_prices(t).collect()
    assert tags[-1]["avg_sale_price"] is None or all(r["avg_sale_price"] is not None for r in tags)
    share = R.quarterly_category_share(warehouse).collect()
    assert sum(r["pct_of_quarter_revenue"] for r in share if (r["year"], r["quarter"]) == (2023, 1)) == M("100.0")
    rollup = R.revenue_rollup(warehouse).collect()
    grand = [r for r in rollup if r["level"] == 3][0]
    years = [r for r in rollup if r["level"] == 2]
    assert sum(r["total_revenue"] for r in years) == grand["total_revenue"]
    complete = R.country_payment_complete(warehouse).collect()
    fact_total = warehouse.read("fact_pet_sales").agg(F.sum("sale_price")).first()[0] + warehouse.read(
        "fact_product_sales"
    ).agg(F.sum("line_total")).first()[0]
    assert sum(r["total_revenue"] for r in complete) == fact_total


def test_late_extracts_take_their_place(spark, loaded):
    """The history made with some extracts missing and then all of them equals
    the one made with all, and stored versions keep their keys."""
    shoppers = sources(spark)["shoppers"]
    emails = sorted(r.email for r in shoppers.where("email is not null").select("email").distinct().collect())
    whole = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-") + "/whole")
    W.refresh(spark, loaded, shoppers, whole.path, run_date="2024-01-01")
    late = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-") + "/late")
    W.refresh(spark, loaded, shoppers.where(shoppers.email != emails[0]), late.path, run_date="2024-01-01")
    stored = {(r.email, r.valid_from): r.customer_key for r in late.read("dim_customer").collect()}
    assert emails[0] not in {e for e, _ in stored}
    W.refresh(spark, loaded, shoppers, late.path, run_date="2024-01-01")
    columns = ["email", "city", "country", "valid_from", "valid_to", "is_current"]
    rows = lambda wh: sorted(map(str, wh.read("dim_customer").select(columns).collect()))
    assert rows(late) == rows(whole)
    assert stored.items() <= {(r.email, r.valid_from): r.customer_key for r in late.read("dim_customer").collect()}.items()
    assert _counts(late.counts()) == _counts(whole.counts())


def test_stored_sales_keep_their_city_after_a_late_first_extract(spark, loaded):
    shoppers = sources(spark)["shoppers"]
    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-") + "/wh")
    sold_to = lambda: {
        (r.order_code, r.pet_key): (r.customer_key, r.email, r.city)
        for r in wh.read("fact_pet_sales").join(wh.read("dim_customer"), "customer_key").collect()
    }
    later = shoppers.where("extract_date > date'2023-01-31'")
    W.refresh(spark, loaded, later, wh.path, run_date="2024-01-01")
    before = sold_to()
    # a made-up first extract of a customer with sales, from another city
    email = sorted(before.values())[0][1]
    first = later.where(F.col("email") == email).orderBy("extract_date").limit(1)
    late = first.withColumn("extract_date", F.date_sub("extract_date", 20)).withColumn("city", F.lit("Elsewhere"))
    late = late.withColumn("registered_at", F.expr("registered_at - interval 90 days"))
    late = later.unionByName(late)
    versions = wh.read("dim_customer").where(F.col("email") == email).count()
    W.refresh(spark, loaded, late, wh.path, run_date="2024-01-01")
    assert before.items() <= sold_to().items()
    assert wh.read("dim_customer").where(F.col("email") == email).count() == versions + 1
    again = sorted(map(str, wh.read("dim_customer").collect()))
    W.refresh(spark, loaded, late, wh.path, run_date="2024-01-01")
    assert sorted(map(str, wh.read("dim_customer").collect())) == again


def test_refresh_touches_only_what_is_new(spark, loaded):
    shoppers = sources(spark)["shoppers"]
    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-") + "/wh")
    files = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{wh.path}/**/*.parquet", recursive=True)}
    W.refresh(spark, loaded, shoppers, wh.path, run_date="2024-01-01", orders_landed_before="2023-03-01")
    before, held = files(), {f: wh.rows_by_month(f) for f in W.FACTS}
    assert any(held.values())
    # one customer more, made up, and the orders that have landed since
    one = shoppers.where("email is not null").limit(1).withColumn("email", F.lit("new@made.up"))
    W.refresh(spark, loaded, shoppers.unionByName(one), wh.path, run_date="2024-01-01")
    added = set(files()) - set(before)
    assert before.items() <= files().items()
    assert len({f.split("part=")[1].split("/")[0] for f in added if "dim_customer" in f}) == 1
    for fact, months in held.items():
        new = {int(f.split("month=")[1].split("/")[0]) for f in added if fact in f}
        assert new == {m for m, n in wh.rows_by_month(fact).items() if n != months.get(m)}
    plan = wh.read_months("fact_pet_sales", [202302])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan or "PartitionFilters: [(month" in plan


def test_order_stored_in_part_gets_its_other_lines(spark, loaded, tmp_path):
    shoppers, wh = sources(spark)["shoppers"], W.Warehouse(spark, f"{tmp_path}/wh")
    sales = lambda: {r.product_sale_key: r for r in wh.read("fact_product_sales").collect()}
    W.refresh(spark, loaded, shoppers, wh.path)
    before = sales()
    # a made-up line that comes after its order was stored
    later, sold = f"{tmp_path}/later", before[1]
    shutil.copytree(loaded, later)
    other = wh.read("dim_product").where(F.col("product_key") != sold.product_key).first()
    line = (sold.order_code, other.product_code, 2, M("1.50"))
    spark.createDataFrame([line], RL.read_operational(spark, later)["order_product"].schema).write.mode("append").parquet(f"{later}/order_product")
    W.refresh(spark, later, shoppers, wh.path)
    after = sales()
    assert before.items() <= after.items()
    assert [(k, after[k].order_code, after[k].product_key) for k in after.keys() - before.keys()] == [
        (len(before) + 1, sold.order_code, other.product_key)
    ]


def test_closing_days_need_the_extracts_only(spark, tmp_path):
    shoppers = sources(spark)["shoppers"]
    shoppers.write.parquet(f"{tmp_path}/shoppers.parquet")
    days = shop_queries.date_offset(spark, str(tmp_path)).collect()
    assert {r.email for r in days} == {r.email for r in shoppers.where("email is not null").collect()}
    assert all((r.valid_from - r.day_before).days == 1 for r in days)


def test_checked_rows_stay_where_they_are(spark):
    """Orders and lines are not dealt out by customer or item to find unknown ones:
    a busy customer or item would put a large share of them into one task."""
    plans = {}

    def freeze(name, rows):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        return cut_lineage(rows)

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        RL.stage(sources(spark), freeze=freeze)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in plans["shop_orders"]
    dealt = set(re.findall(r"hashpartitioning\((\w+)#", plans["order_lines"]))
    assert dealt <= {"order_code", "_pk"}


def test_sales_are_numbered_by_order_and_item(spark, warehouse):
    for fact, key, dim, item in (
        ("fact_pet_sales", "pet_sale_key", "dim_pet", "pet_code"),
        ("fact_product_sales", "product_sale_key", "dim_product", "product_code"),
    ):
        sales = warehouse.read(fact).join(warehouse.read(dim).select(item, item.replace("code", "key")), item.replace("code", "key"))
        rows = sorted((r["order_code"], r[item], r[key]) for r in sales.collect())
        assert [k for *_, k in rows] == list(range(1, len(rows) + 1))
