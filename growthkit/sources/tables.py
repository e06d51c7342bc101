"""Declared schemas of the shop's tables and a reader that applies them.

Reading with a declared schema skips footer-based schema merging, fixes the
types the analyses rely on (64-bit keys, decimal money, day shards as text)
and fails fast when an export drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PARAM = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField(
            "value",
            T.StructType(
                [
                    T.StructField("string_value", T.StringType()),
                    T.StructField("int_value", T.LongType()),
                    T.StructField("double_value", T.DoubleType()),
                ]
            ),
        ),
    ]
)
PARAMS_TYPE = T.ArrayType(_PARAM)
ITEMS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.StringType()),
            T.StructField("item_name", T.StringType()),
            T.StructField("item_category", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("quantity", T.LongType()),
        ]
    )
)

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "web_events": _schema(
        ("event_date", T.StringType()),
        ("event_timestamp", T.LongType()),
        ("event_name", T.StringType()),
        ("user_pseudo_id", T.StringType()),
        ("event_params", PARAMS_TYPE),
        ("user_properties", PARAMS_TYPE),
        ("items", ITEMS_TYPE),
        ("device_category", T.StringType()),
        ("geo_country", T.StringType()),
    ),
    "shop_users": _schema(
        ("user_id", T.LongType()),
        ("user_city", T.StringType()),
        ("user_age", T.IntegerType()),
        ("loyalty_status", T.StringType()),
        ("user_email", T.StringType()),
        ("promo_signup_flag", T.IntegerType()),
        ("signup_source", T.StringType()),
        ("signup_device", T.StringType()),
        ("signup_datetime", T.StringType()),
    ),
    "products": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("product_brand", T.StringType()),
        ("product_category", T.StringType()),
        ("product_price", MONEY),
    ),
    "online_orders": _schema(
        ("order_id", T.LongType()),
        ("user_id", T.LongType()),
        ("order_date", T.DateType()),
        ("tracking_number", T.StringType()),
        ("courier", T.StringType()),
        ("shipment_date", T.DateType()),
        ("delivery_date", T.DateType()),
    ),
    "order_items": _schema(
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
    ),
    "payments": _schema(
        ("order_id", T.LongType()),
        ("payment_method", T.StringType()),
        ("payment_status", T.StringType()),
        ("amount", MONEY),
    ),
    "store_order_lines": _schema(
        ("store_order_id", T.LongType()),
        ("user_id", T.LongType()),
        ("order_date", T.DateType()),
        ("store_code", T.StringType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
    ),
    "user_events_raw": _schema(
        ("event_id", T.LongType()),
        ("user_id", T.LongType()),
        ("event_type", T.StringType()),
        ("revenue", MONEY),
        ("event_datetime", T.StringType()),
    ),
    "fb_ads_daily": _schema(
        ("ad_date", T.DateType()),
        ("campaign_id", T.LongType()),
        ("campaign_name", T.StringType()),
        ("adset_id", T.LongType()),
        ("adset_name", T.StringType()),
        ("spend", T.LongType()),
        ("impressions", T.LongType()),
        ("reach", T.LongType()),
        ("clicks", T.LongType()),
        ("leads", T.LongType()),
        ("value", T.LongType()),
        ("url_parameters", T.StringType()),
    ),
    "google_ads_daily": _schema(
        ("ad_date", T.DateType()),
        ("campaign_name", T.StringType()),
        ("spend", T.LongType()),
        ("impressions", T.LongType()),
        ("reach", T.LongType()),
        ("clicks", T.LongType()),
        ("leads", T.LongType()),
        ("value", T.LongType()),
        ("url_parameters", T.StringType()),
    ),
    "applications": _schema(
        ("row_id", T.LongType()),
        ("applicant_id", T.LongType()),
        ("applied_at", T.StringType()),
        ("amount", T.DoubleType()),
        ("age", T.IntegerType()),
        ("industry", T.StringType()),
        ("marital_status", T.StringType()),
        ("location", T.StringType()),
        ("external_rating", T.DoubleType()),
        ("education_level", T.StringType()),
    ),
    "industries": _schema(
        ("industry", T.StringType()),
        ("score", T.DoubleType()),
    ),
    "customer": _schema(
        ("c_custkey", T.LongType()),
        ("c_name", T.StringType()),
        ("c_nationkey", T.IntegerType()),
        ("c_acctbal", T.DoubleType()),
        ("c_mktsegment", T.StringType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (or the file's own if unknown)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
