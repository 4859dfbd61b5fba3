"""Sales whose customer's location was corrected, on a small made-up warehouse."""

import datetime as dt

from wareloom.plans.reports import restated_sales


class Tables(dict):
    read = dict.__getitem__


def day(month, d=1):
    return dt.date(2025, month, d)


def test_restated_sales(spark):
    customers = "customer_key long, email string, city string, country string, valid_from date, valid_to date"
    before = spark.createDataFrame([(1, "a@x", "Rome", "IT", day(1), None), (2, "b@x", None, "NO", day(1), None)], customers)
    # a late extract shows that a@x lived in Oslo from March to May
    after = [(1, "a@x", "Rome", "IT", day(1), day(2, 28)), (3, "a@x", "Oslo", "NO", day(3), day(5, 31)), (4, "a@x", "Rome", "IT", day(6), None)]
    wh = Tables(
        dim_customer=spark.createDataFrame([*after, (2, "b@x", None, "NO", day(1), None)], customers),
        dim_date=spark.createDataFrame([(m, day(m, 15)) for m in range(1, 8)], "date_key int, full_date date").selectExpr(
            "*", "year(full_date) AS year", "month(full_date) AS month", "quarter(full_date) AS quarter"
        ),
        dim_pet=spark.createDataFrame([(1, "P1")], "pet_key long, pet_code string"),
        dim_product=spark.createDataFrame([(1, "S1")], "product_key long, product_code string"),
        fact_pet_sales=spark.createDataFrame(
            [(1, "o1", 1, 1, 2), (2, "o4", 1, 1, 4), (3, "o6", 1, 1, 6), (4, "b4", 1, 2, 4), (5, "new", 1, 1, 4)],
            "pet_sale_key long, order_code string, pet_key long, customer_key long, date_key int",
        ),
        fact_product_sales=spark.createDataFrame(
            [(1, "o4", 1, 1, 4)], "product_sale_key long, order_code string, product_key long, customer_key long, date_key int"
        ),
    )
    got = restated_sales(wh, before, {"fact_pet_sales": 4, "fact_product_sales": 1}).collect()
    rest = ("a@x", "Rome", "IT", "Oslo", "NO", "Rome", "IT")
    assert sorted(tuple(r) for r in got) == [("pet", "o4", "P1", *rest), ("product", "o4", "S1", *rest)]
