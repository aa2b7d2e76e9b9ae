"""Website and app orders: one order-event shape, merged, and encoded as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.plans.payloads import create_stream
from logweave.sources.topics import read_table

# The all-orders stream's declared columns.
ALL_ORDERS_SCHEMA = T.StructType([
    T.StructField("orderid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("cost", T.DecimalType(6, 2)),
    T.StructField("ordertime", T.TimestampType()),
    T.StructField("purchase_method", T.StringType()),
])

# JSON options that keep a timestamp's microseconds and zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def insert_into(target: T.StructType, *selects: DataFrame) -> DataFrame:
    """``INSERT INTO target SELECT ...`` from several queries: union all, cast to the target schema."""
    cast = [s.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields]) for s in selects]
    out = cast[0]
    for s in cast[1:]:
        out = out.unionByName(s)
    return out


def web_events(web: DataFrame) -> DataFrame:
    """Website orders as stored, tagged ``WEBSITE``."""
    return web.select("orderid", "name", "items", "cost", "ordertime",
                      F.lit("WEBSITE").alias("purchase_method"))


def app_events(app: DataFrame) -> DataFrame:
    """App orders renamed and converted: epoch milliseconds to a timestamp, tagged ``APP``."""
    return app.select(F.col("id").cast("string").alias("orderid"), "name", "items",
                      F.col("price").alias("cost"), F.timestamp_millis("ordertime").alias("ordertime"),
                      F.lit("APP").alias("purchase_method"))


def all_order_events(web: DataFrame, app: DataFrame) -> DataFrame:
    """Both channels in one stream; repeated rows stay repeated."""
    create_stream(web, "web_orders_stream")
    create_stream(app, "app_orders_stream")
    return insert_into(ALL_ORDERS_SCHEMA, web_events(web), app_events(app))


def encode_orders(web: DataFrame) -> DataFrame:
    """Key each order by its id and encode it as one JSON object."""
    value = F.to_json(F.struct("orderid", "name", "items", "cost", "ordertime"), JSON_OPTIONS)
    return web.select(F.col("orderid").alias("key"), value.alias("value"))


def decode_orders(encoded: DataFrame) -> DataFrame:
    """Parse encoded orders back with the declared types (the inverse of ``encode_orders``)."""
    schema = T.StructType([f for f in ALL_ORDERS_SCHEMA.fields if f.name != "purchase_method"])
    return encoded.select(F.from_json("value", schema, JSON_OPTIONS).alias("o")).select("o.*")


def run_all_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_order_events(read_table(spark, data_dir, "web_orders"), read_table(spark, data_dir, "app_orders"))


def run_json_encode_web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_orders(read_table(spark, data_dir, "web_orders"))
