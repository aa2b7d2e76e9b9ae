"""Reports over the history of keys: visits, validity periods, futile deletes, sales per hour and day.

What a record needs to know of its key's previous record comes from a running
maximum over bounded ranges of the log, not from a window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import utf8
from logweave.operators.aggregates import offset_bucket, running_aggregate
from logweave.plans.payloads import decode_pageviews
from logweave.sources.topics import read_table

DAY_MICROS = 86_400_000_000
# Width of the key column in the listener's log.
KEY_WIDTH = 10


def utc_day(micros: Column) -> Column:
    """The UTC date of microseconds since 1970, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / DAY_MICROS).cast("int"))


def pageview_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: views that follow one another by at most the gap, in event time."""
    views, _ = decode_pageviews(records)
    # The order names every column, so that only identical rows are repeats and all steps share one shuffle of the views.
    order, at = ["at", "partition", "offset", "pageid", "key", "viewtime"], F.unix_micros("timestamp")
    # Never null: a view without a time comes before the first day.
    user, day = F.coalesce("userid", F.lit("")), F.coalesce(F.floor(at / DAY_MICROS), F.lit(-(1 << 63)))
    views = (views.filter(F.col("userid").isNotNull()).withColumn("at", at)
             .select(user.alias("userid"), day.alias("day"), *order))
    after = running_aggregate(views, ["userid"], order, "day", F.col("at"), "max", "before", inclusive=False, drop_repeats=True)
    starts = F.when(F.col("at") - F.col("before") <= gap_minutes * 60_000_000, 0).otherwise(1)
    visits = running_aggregate(after, ["userid"], order, "day", starts, "sum", "visit")
    return (visits.groupBy("userid", "visit")
            .agg(F.timestamp_micros(F.min("at")).alias("session_start"), F.timestamp_micros(F.max("at")).alias("session_end"),
                 F.count(F.lit(1)).alias("views"), F.count_distinct("pageid").alias("pages")).drop("visit"))


def user_version_history(updates: DataFrame) -> DataFrame:
    """The period in which each version of a user was current; a delete ends a period and starts none."""
    counted = (updates.filter(F.col("key").isNotNull()).groupBy("key", "timestamp")
               .agg(F.max_by(F.struct("partition", "offset", "value"), F.struct("offset", "partition")).alias("r"))
               .withColumn("back", -F.unix_micros("timestamp")))
    # In reverse order the next version is the latest one already passed.
    ends = running_aggregate(counted, ["key"], ["back"], F.floor(F.col("back") / DAY_MICROS), F.col("back"), "max", "next",
                             inclusive=False)
    return ends.filter(F.col("r.value").isNotNull()).select(
        "key", F.col("timestamp").alias("valid_from"), F.timestamp_micros(-F.col("next")).alias("valid_to"),
        "r.value.name", "r.value.address", "r.value.user_id", "r.partition", "r.offset")


def tombstone_audit(log: DataFrame) -> DataFrame:
    """Per topic and key, deletes that removed nothing because no live record stood before them."""
    rows = (log.filter(F.col("key").isNotNull())
            .select("topic", "key", "partition", "offset", "timestamp", F.col("value").isNull().alias("deleted")).distinct())
    order, group = ["offset", "timestamp", "partition"], ["topic", "key"]
    last = running_aggregate(rows, group, order, offset_bucket("offset"), F.struct(*order, "deleted"), "max", "last", inclusive=False)
    both = running_aggregate(last, group, order, offset_bucket("offset"), F.when(~F.col("deleted"), 1).otherwise(0), "sum", "live")
    futile = F.col("deleted") & F.coalesce(F.col("last.deleted"), F.lit(True))
    return (both.groupBy(*group)
            .agg(F.count_if("deleted").alias("deletes"), F.count_if(futile & (F.col("live") == 0)).alias("never_live"),
                 F.count_if(futile & (F.col("live") > 0)).alias("already_deleted"))
            .filter("never_live + already_deleted > 0"))


def electronic_sales_by_hour(orders: DataFrame) -> DataFrame:
    """Orders and revenue per product and UTC hour of the record's time; an order that was sent again counts once."""
    own = F.when(F.col("value.order_id").isNull(), F.struct("partition", "offset"))
    first = (orders.filter(F.col("value").isNotNull()).groupBy(F.col("value.order_id").alias("order_id"), own.alias("own"))
             .agg(F.min_by(F.struct("timestamp", "value.electronic_id", "value.price"),
                           F.struct("timestamp", "partition", "offset")).alias("r")).select("r.*"))
    hour = F.floor(F.unix_seconds("timestamp") / 3600) * 3600
    return (first.groupBy("electronic_id", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("price", F.lit(0.0))).alias("revenue"))
            .select("electronic_id", F.timestamp_seconds("hour").alias("window_start"),
                    F.timestamp_seconds(F.col("hour") + 3600).alias("window_end"), "orders", "revenue"))


def daily_item_sales(web: DataFrame, app: DataFrame) -> DataFrame:
    """How many orders of a day and channel hold an item, and how many units of it; repeated rows of an order count once."""
    def side(orders: DataFrame, order_id: str, micros: Column, method: str) -> DataFrame:
        return orders.select(F.col(order_id).cast("string").alias("order_id"), utc_day(micros).alias("order_day"),
                             F.lit(method).alias("purchase_method"), "items").distinct()

    both = side(web, "orderid", F.unix_micros("ordertime"), "WEBSITE").union(side(app, "id", F.col("ordertime") * 1000, "APP"))
    items = both.select("order_id", "order_day", "purchase_method", F.explode("items").alias("item")).filter("item is not null")
    return (items.groupBy("order_day", "purchase_method", "item", "order_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("order_day", "purchase_method", "item").agg(F.count(F.lit(1)).alias("orders"), F.sum("n").alias("units")))


def consumed_event_log(log: DataFrame, topic: str = "purchases") -> DataFrame:
    """One text line per record, keys filled up to a common width and never cut.

    The width counts UTF-16 units, as the padding of JVM log lines does.
    """
    key, value = F.coalesce(utf8("key"), F.lit("null")), F.coalesce(utf8("value"), F.lit("null"))
    missing = F.greatest(F.lit(KEY_WIDTH) - F.octet_length(F.encode(key, "UTF-16BE")) / 2, F.lit(0)).cast("int")
    line = F.concat(F.lit(f"Consumed event from topic {topic}: key = "), key, F.repeat(F.lit(" "), missing), F.lit(" value = "), value)
    return log.filter(F.col("topic") == topic).select("partition", "offset", line.alias("line")).distinct()


def run_pageview_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pageview_sessions(read_table(spark, data_dir, "topic_log").filter("topic = 'pageviews'"))


def run_user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_version_history(read_table(spark, data_dir, "user_updates"))


def run_tombstone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return tombstone_audit(read_table(spark, data_dir, "topic_log"))


def run_electronic_sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return electronic_sales_by_hour(read_table(spark, data_dir, "electronic_orders"))


def run_daily_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_item_sales(read_table(spark, data_dir, "web_orders"), read_table(spark, data_dir, "app_orders"))


def run_consumed_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumed_event_log(read_table(spark, data_dir, "topic_log"))
