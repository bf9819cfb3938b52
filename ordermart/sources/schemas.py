"""Declared schemas of the raw and clean tables.

Raw tables arrive with their times as text; the clean tables carry parsed
times and the flags added by cleaning. Column names keep the source's own
spellings (``product_name_lenght``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        *[(c, S) for c in ORDER_TIME_COLUMNS]),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)
# Geolocation is profiled but not cleaned or modelled.
CLEAN_TABLES = tuple(t for t in RAW_TABLES if t != "geolocation")

# Text columns that hold times in each raw table.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": ORDER_TIME_COLUMNS,
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Flags added by cleaning, per raw table, in the order they are reported.
FLAG_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": ("delivery_date_missing_flag", "approval_date_suspicious_flag",
                      "extreme_delivery_delay_flag"),
    "order_reviews": ("shared_review_id_flag",),
    "products": ("zero_weight_flag", "missing_category_flag"),
}


def clean_schema(table: str) -> T.StructType:
    """Schema of a clean table: raw columns with parsed times, plus added columns."""
    fields = []
    for f in RAW_SCHEMAS[table].fields:
        dtype = TS if f.name in TIME_COLUMNS.get(table, ()) else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    if table == "order_headers":
        fields += [T.StructField("delivery_date_missing_flag", B, True),
                   T.StructField("approval_date_suspicious_flag", B, True),
                   T.StructField("delivery_time_days", D, True),
                   T.StructField("extreme_delivery_delay_flag", B, True)]
    elif table == "order_reviews":
        fields.append(T.StructField("shared_review_id_flag", B, True))
    elif table == "products":
        fields += [T.StructField("zero_weight_flag", B, True),
                   T.StructField("missing_category_flag", B, True)]
    return T.StructType(fields)


# Declared primary keys of the warehouse tables.
PRIMARY_KEYS: dict[str, str] = {
    "order_headers": "order_id",
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
    "category_translation": "product_category_name",
}

# Declared text lengths of the warehouse tables (characters): ids 50, cities
# and category names 100, states 5, order status 20, review title 200.
DECLARED_LENGTHS: dict[str, dict[str, int]] = {
    "order_headers": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "customers": {"customer_id": 50, "customer_unique_id": 50, "customer_city": 100,
                  "customer_state": 5},
    "sellers": {"seller_id": 50, "seller_city": 100, "seller_state": 5},
    "products": {"product_id": 50, "product_category_name": 100},
    "category_translation": {"product_category_name": 100, "product_category_name_english": 100},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_reviews": {"review_id": 50, "order_id": 50, "review_comment_title": 200},
}
