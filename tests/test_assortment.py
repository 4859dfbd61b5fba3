"""Products bought together and expected demand, on small made-up shops."""

import os

import pytest
from pyspark.sql import functions as F

from wareloom.plans import assortment


def shop(spark, sales, cancelled=(), products=()):
    """Operational tables for made-up sales (order, month, product, quantity)."""
    orders = {o: month for o, month, _, _ in sales}
    return {
        "order": spark.createDataFrame(
            [(o, "cancelled" if o in cancelled else "placed", month + "-15") for o, month in orders.items()],
            "order_code string, status string, order_date string",
        ).withColumn("order_date", F.to_timestamp("order_date")),
        "order_product": spark.createDataFrame([(o, p, q) for o, _, p, q in sales], "order_code string, product_code string, quantity int"),
        "product": spark.createDataFrame([(p,) for p in sorted({s[2] for s in sales} | set(products))], "product_code string"),
    }


def test_products_bought_together(spark):
    sales = [(f"o{i}", "2026-01", p, 1) for i in range(6) for p in ("a", "b")]
    sales += [(f"o{i}", "2026-01", "c", 9) for i in range(4)]  # too few orders
    sales += [("o6", "2026-01", "a", 1), ("o7", "2026-01", "d", 1), ("gone", "2026-01", "a", 1), ("gone", "2026-01", "b", 1)]
    got = assortment.products_bought_together(shop(spark, sales, {"gone"})).collect()
    assert [tuple(r) for r in got] == [("a", "b", 7, 6, 6, pytest.approx(6 * 8 / (7 * 6)))]


def test_forecast_follows_level_and_season(spark):
    months = [f"{y}-{m:02}" for y in (2023, 2024, 2025, 2026) for m in range(1, 13)]
    # twice as many sales each October, nothing in November
    units = lambda month: {"10": 20, "11": 0}.get(month[-2:], 10)
    sales = [(f"{p}{m}", m, p, k * units(m)) for m in months if units(m) for p, k in (("a", 1), ("b", 3))]
    sales += [("new", "2026-10", "late", 7)]
    run = lambda s: {(r.product_code, r.month.month): (r.units_sold, r.forecast) for r in assortment.product_demand_forecast(shop(spark, s, products=["never"])).collect()}
    got = run(sales)
    assert len(got) == 12
    assert got["a", 10][0] == 20 and got["b", 11][0] == 0 and got["late", 10][0] == 7
    assert got["a", 10][1] == pytest.approx(20, rel=0.1) and got["b", 12][1] == pytest.approx(30, rel=0.1)
    assert got["b", 11][1] == 0
    assert got["never", 10][1] == got["late", 10][1] == pytest.approx(40)
    before = run([s for s in sales if s[1] < "2026-10" or s[2] == "late"])
    assert {k: v[1] for k, v in before.items()} == {k: pytest.approx(v[1]) for k, v in got.items()}


def test_forecast_without_history(spark):
    got = assortment.product_demand_forecast(shop(spark, [("o", "2026-11", "a", 4)])).orderBy("month").collect()
    assert [(r.units_sold, r.forecast) for r in got] == [(0, 0.0), (4, 0.0), (0, 0.0)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_years_months(spark, data_root, size):
    folder = os.path.join(data_root, size)
    got = assortment.run_product_demand_forecast(spark, folder)
    year_before = assortment.product_demand_forecast(assortment._oltp(spark, folder), "2025-10-01")
    last = year_before.select("product_code", F.add_months("month", 12).alias("month"), F.col("units_sold").alias("last"))
    own, naive = got.join(last, ["product_code", "month"]).agg(
        F.sum(F.abs(F.col("forecast") - F.col("units_sold"))), F.sum(F.abs(F.col("last") - F.col("units_sold")))
    ).first()
    assert own < naive
