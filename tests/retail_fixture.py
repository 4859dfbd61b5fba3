"""A tiny shop export with one case of every dirty row the loader handles.
All names, emails and codes are made up for the tests."""

import datetime as dt
from decimal import Decimal as M

BREEDS = [
    ("Husky", "canine", "dogs", None),
    ("Poodle", "canine", None, "curly"),
    ("Ragdoll", "feline", "cats", None),
]
BREEDS_SCHEMA = "breed_name string, category_name string, category_description string, description string"

PRODUCTS = [
    ("SKU-1", "Bowl", "canine", "Acme", "acme@x", "NO", M("5.00"), 3, "piece"),
    ("SKU-2", "Leash", "canine", "Acme", "acme@x", "NO", M("9.50"), 0, "piece"),
    ("SKU-3", "Toy", "feline", "Zeta", "acme@x", "SE", M("2.00"), 1, "piece"),  # shares email
    ("SKU-4", "Brush", "feline", "Bolt", "bolt@x", "DK", None, 1, "piece"),  # null price
    ("SKU-5", "Bed", "feline", "Bolt", "bolt@x", "DK", M("20.00"), -1, "piece"),  # negative stock
    ("SKU-6", "Food", "feline", "Bolt", "bolt@x", "DK", M("3.00"), 10, "bag"),
]
PRODUCTS_SCHEMA = (
    "product_code string, product_name string, category_name string, supplier_name string, "
    "supplier_email string, supplier_country string, unit_price decimal(10,2), stock_qty int, unit string"
)

T = dt.datetime
PETS = [
    ("P1", "Rex", "Husky", 10, "M", M("100.00"), "available", T(2023, 1, 1), ["calm", "calm", "big"]),
    ("P1", "Rex", "Husky", 10, "M", M("90.00"), "available", T(2023, 2, 1), ["calm"]),  # resent later
    ("P2", "Fifi", "Poodle", 5, "F", M("200.00"), "sold", T(2023, 1, 3), []),
    ("P2", "Fifi", "Poodle", 5, "F", M("200.00"), "sold", T(2023, 1, 3), []),  # exact repeat
    ("P3", "Tom", "Ragdoll", 2, "m", M("50.00"), "available", T(2023, 1, 4), ["small"]),  # bad gender
    ("P4", "Kit", "Ragdoll", 3, "F", M("60.00"), "Sold", T(2023, 1, 5), []),  # bad status
    ("P5", "Neg", "Ragdoll", -1, "F", M("-1.00"), "pending", T(2023, 1, 6), []),  # range twice
    ("P6", "N" * 101, "Ragdoll", 1, "F", M("1.00"), "pending", T(2023, 1, 7), []),  # long name
    ("P7", "Mix", "Unknown", 1, "F", M("1.00"), "pending", T(2023, 1, 8), []),  # unknown breed
    ("P8", None, "Ragdoll", 1, "F", M("70.00"), "available", T(2023, 1, 9), ["tiny"]),  # null name
    ("P9", "Lu", "Ragdoll", 4, "F", M("80.00"), "pending", T(2023, 1, 10), ["small", "calm"]),
]
PETS_SCHEMA = (
    "pet_code string, pet_name string, breed_name string, age_months int, gender string, "
    "price decimal(10,2), status string, listed_at timestamp_ntz, tags array<string>"
)

D = dt.date
SHOPPERS = [
    ("ann@x", "Ann", "Lee", None, "Oslo", "NO", T(2023, 1, 2), D(2023, 1, 2)),
    ("ann@x", "Ann", "Lee", None, "Bergen", "NO", T(2023, 1, 2), D(2023, 6, 1)),  # moved
    ("bo@x", "Bo", "Ek", "1", None, "SE", T(2023, 1, 3), D(2023, 1, 4)),
    ("bo@x", "Bo", "Ek", "1", None, "SE", T(2023, 1, 3), D(2023, 1, 4)),  # repeat
    ("cy@x", "Cy", "Do", None, "Rome", "IT", T(2023, 2, 1), D(2023, 2, 1)),
]
SHOPPERS_SCHEMA = (
    "email string, first_name string, last_name string, phone string, city string, country string, "
    "registered_at timestamp_ntz, extract_date date"
)

ORDERS = [
    ("O1", "ann@x", T(2023, 2, 1, 10), "delivered", "card", M("1.00"), "Oslo", "NO", T(2023, 2, 1, 12)),
    ("O1", "ann@x", T(2023, 2, 1, 10), "shipped", "card", M("1.00"), "Oslo", "NO", T(2023, 2, 3, 12)),  # resent
    ("O2", "bo@x", T(2023, 2, 2, 10), "cancelled", "cash", M("1.00"), None, None, T(2023, 2, 2, 12)),
    ("O3", "bo@x", T(2023, 3, 5, 10), "placed", "paypal", M("1.00"), "Lund", "SE", T(2023, 3, 5, 12)),
    ("O4", "BO@X", T(2023, 3, 6, 10), "placed", "paypal", M("1.00"), "Lund", "SE", T(2023, 3, 6, 12)),  # unknown
    ("O5", "cy@x", T(2023, 3, 7, 10), " shipped", "voucher", M("1.00"), "Rome", "IT", T(2023, 3, 7, 12)),
    ("O6", "cy@x", T(2023, 7, 7, 10), "processing", "card", M("1.00"), "Rome", None, T(2023, 7, 7, 12)),
    ("O7", "ann@x", T(2023, 7, 8, 10), "delivered", "card", M("1.00"), "Bergen", "NO", T(2023, 7, 8, 12)),
]
ORDERS_SCHEMA = (
    "order_code string, customer_email string, order_date timestamp_ntz, status string, "
    "payment_method string, total_amount decimal(10,2), shipping_city string, shipping_country string, "
    "landed_at timestamp_ntz"
)

LINES = [
    ("O1", "pet", "P1", None, M("95.00")),
    ("O1", "product", "SKU-1", 2, M("5.00")),
    ("O1", "product", "SKU-6", 1, M("3.00")),
    ("O2", "pet", "P2", None, M("200.00")),
    ("O3", "product", "SKU-1", 1, M("4.00")),
    ("O3", "product", "SKU-1", 1, M("4.00")),  # same item twice
    ("O3", "product", "SKU-2", 0, M("9.50")),  # zero quantity
    ("O6", "pet", "P9", None, M("80.00")),
    ("O7", "pet", "P9", None, M("85.00")),  # pet sold twice
    ("O7", "product", "SKU-000000", 1, M("1.00")),  # unknown item
    ("O9", "product", "SKU-1", 1, M("5.00")),  # unknown order
    ("O6", "product", "SKU-6", 2, None),  # null price
]
LINES_SCHEMA = "order_code string, line_type string, item_code string, quantity int, unit_price decimal(10,2)"


def sources(spark):
    return {
        "breeds": spark.createDataFrame(BREEDS, BREEDS_SCHEMA),
        "products": spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
        "pets": spark.createDataFrame(PETS, PETS_SCHEMA),
        "shoppers": spark.createDataFrame(SHOPPERS, SHOPPERS_SCHEMA),
        "shop_orders": spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
        "order_lines": spark.createDataFrame(LINES, LINES_SCHEMA),
    }
