"""Declared streams over JSON payloads: page views and HTTP produce bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.json import read_object, typed
from logweave.functions.text import utf8
from logweave.sources.topics import read_table

# Declared page-view columns and their JSON types.
PAGEVIEW_COLUMNS = [("viewtime", "bigint"), ("userid", "string"), ("pageid", "string")]


def decode_pageviews(records: DataFrame, once: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode page-view values with the declared schema: ``(views, rejects)``.

    A member takes its value when it has the declared JSON type and is null
    otherwise; values that are not one JSON object are rejected. With
    ``once``, stored repeats are dropped from the decoded rows.
    """
    live = records.filter(F.col("value").isNotNull())
    text = utf8("value")
    found = read_object(text, ", ".join(f"{name}: variant" for name, _ in PAGEVIEW_COLUMNS))
    d = live.select("partition", "offset", "timestamp", utf8("key").alias("key"), text.alias("_text"),
                    found.isNotNull().alias("_ok"),
                    *[typed(found.getField(name), t).alias(name) for name, t in PAGEVIEW_COLUMNS])
    views = d.filter("_ok").drop("_text", "_ok")
    rejects = d.filter(~F.col("_ok")).select("partition", "offset", F.col("_text").alias("value"),
                                             F.lit("not a JSON object").alias("error"))
    if once:
        views, rejects = views.distinct(), rejects.distinct()
    return views, rejects


def create_stream(df: DataFrame, name: str) -> DataFrame:
    """Register a decoded stream under a name that SQL can query."""
    df.createOrReplaceTempView(name)
    return df


def run_pageview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "topic_log")
    views, _ = decode_pageviews(log.filter(F.col("topic") == "pageviews"), once=True)
    return create_stream(views, "pageviews_stream")


# --- HTTP produce bodies -------------------------------------------------------

JSON_V2 = "application/vnd.records.json.v2+json"
AVRO_V2 = "application/vnd.records.avro.v2+json"
SINGLE = "application/json"


# The members that any of the three forms needs. ``key`` and ``value`` stand in the single form.
BODY = ("records: array<struct<key: variant, value: struct<count: variant, TallyInfo: struct<count: variant>>>>, "
        "key: struct<data: variant>, value: struct<data: struct<count: variant>>")


def unpack_produce_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Produce-request bodies to counter records: ``(records, status)``.

    Batch bodies hold ``records``: a list of ``{key?, value: {count}}`` (JSON
    v2) or ``{value: {TallyInfo: {count}}}`` (Avro v2, keyless); a single
    body is one ``{key: {data}, value: {data: {count}}}``. A body that is not
    JSON or lacks these members is rejected whole; an empty or null list gives
    no records and no error. The status output has one row per request.
    """
    ct, body = F.col("content_type"), F.col("body")
    read = requests.select("request_id", "topic", "content_type", read_object(body, BODY).alias("b"),
                           F.array_contains(F.json_object_keys(body), "records").alias("has_list"),
                           F.get_json_object(body, "$.records").alias("list"))
    element = F.when(ct == JSON_V2, F.transform("b.records", lambda r: F.struct(
        typed(r["key"], "string").alias("key"), typed(r["value"]["count"], "bigint").alias("count")))).when(
        ct == AVRO_V2, F.transform("b.records", lambda r: F.struct(
            F.lit(None).cast("string").alias("key"), typed(r["value"]["TallyInfo"]["count"], "bigint").alias("count")))).when(
        ct == SINGLE, F.array(F.struct(typed(F.col("b.key.data"), "string").alias("key"),
                                       typed(F.col("b.value.data.count"), "bigint").alias("count"))))
    counted = F.coalesce(F.forall("recs", lambda r: r["count"].isNotNull()), F.lit(False))
    batch = ct.isin(JSON_V2, AVRO_V2)
    error = (F.when(F.col("b").isNull(), "body is not a JSON object")
             .when(~ct.isin(JSON_V2, AVRO_V2, SINGLE), F.concat(F.lit("unknown content type "), ct))
             .when(batch & ~F.coalesce("has_list", F.lit(False)), "body has no records member")
             .when(batch & F.col("list").isNull(), None)
             .when(batch & ~counted, "a record lacks an integer count")
             .when((ct == SINGLE) & ~counted, "value.data.count is missing or not an integer"))
    parsed = read.withColumn("recs", element).withColumn("error", error)
    records = (parsed.filter(F.col("error").isNull())
               .select("request_id", "topic", F.posexplode("recs").alias("record_index", "e"))
               .select("request_id", "record_index", "topic", "e.key", "e.count"))
    status = parsed.select(
        "request_id", "topic",
        F.when(F.col("error").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("error").isNull(),
               F.when(F.col("content_type") == SINGLE, F.lit(1)).otherwise(F.coalesce(F.size("recs"), F.lit(0))))
        .alias("records"),
        "error")
    return records, status


def run_rest_produce_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpack_produce_requests(read_table(spark, data_dir, "produce_requests"))[0]
