"""Binary counter topics and the schema registry.

``counters-avro`` values are framed Avro records: ``0x00``, a four-byte
big-endian schema id, then the body written with that schema. The registry
(``schema_versions``) maps ids to schema text per subject and version. It is
small metadata that does not grow with the log; joins to it are left to
Spark's size-based broadcast choice.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import avro as A
from logweave.functions.json import counter_value
from logweave.functions.text import utf8
from logweave.session import ensure_workers_import
from logweave.sources.topics import read_table

TOPIC = "counters-avro"
SUBJECT = "counters-avro-value"

# Reader shape of the counter records.
COUNTER_READER = T.StructType([T.StructField("count", T.LongType()), T.StructField("region", T.StringType())])


def registry_ids(registry: DataFrame) -> DataFrame:
    """One row per schema id with its text (an id names one schema, whatever its subjects)."""
    return registry.groupBy("schema_id").agg(F.min("schema").alias("schema"))


def decode_framed(records: DataFrame, registry: DataFrame, reader: T.StructType = COUNTER_READER
                  ) -> tuple[DataFrame, DataFrame]:
    """Decode framed values with their writer schemas: ``(decoded, rejects)``.

    Framing and the id lookup are column expressions and a join; only the
    bodies of known ids reach the Avro decoder. ``decoded`` carries the
    writer's record as JSON text (``_json``) and the reader columns; repeated
    rows are left to the caller. ``rejects`` holds each record once.
    """
    ensure_workers_import(records.sparkSession)
    framed, sid, body = A.parse_frame(F.col("value"))
    d = records.filter(F.col("value").isNotNull()).select(
        "*", framed.alias("_framed"), sid.alias("_sid"), body.alias("_body"))
    ids = registry_ids(registry).select(F.col("schema_id").cast("long").alias("_sid"), F.col("schema").alias("_schema"))
    d = d.join(ids, "_sid", "left")
    dec = A.avro_to_json(F.when(F.col("_schema").isNotNull(), F.col("_body")), F.col("_schema"))
    d = d.withColumn("_dec", dec)
    reason = (F.when(~F.col("_framed"), F.lit("missing framing: no zero byte and four-byte schema id"))
              .when(F.col("_schema").isNull(), F.concat(F.lit("unknown schema id "), F.col("_sid").cast("string")))
              .when(F.col("_dec.error").isNotNull(), F.col("_dec.error")))
    d = d.withColumn("_reason", reason)
    good = d.filter(F.col("_reason").isNull()).select(
        *records.columns, F.col("_sid").cast("int").alias("schema_id"), F.col("_schema").alias("writer_schema"),
        F.col("_dec.json").alias("_json"), F.from_json(F.col("_dec.json"), reader).alias("_r"))
    good = good.select(*records.columns, "schema_id", "writer_schema", "_json",
                       *[F.col(f"_r.{f.name}").alias(f.name) for f in reader.fields])
    bad = d.filter(F.col("_reason").isNotNull()).select("partition", "offset", F.col("_reason").alias("reason"))
    return good, bad.distinct()


def decode_counters(records: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed counter records ``(partition, offset, key, schema_id, count, region)`` and rejects, each once."""
    good, bad = decode_framed(records, registry)
    return good.select("partition", "offset", utf8("key").alias("key"), "schema_id", "count", "region").distinct(), bad


def counter_body(registry: DataFrame, schema_id: int) -> Column:
    """The Avro body of a record with the column ``count`` under a registered schema.

    Fields other than ``count`` are written with their defaults. Raises
    ValueError if the id is unknown, or if the schema has no whole-number
    ``count``, lacks a default or has a field that is no number, text or flag.
    """
    rows = (registry_ids(registry).filter(F.col("schema_id") == schema_id)
            .select(F.ltrim("schema").startswith("[").alias("union"), F.explode(A.record_fields(F.col("schema"))).alias("f"))
            .select("union", "f.*").orderBy("pos").collect())
    if "count" not in {f["name"] for f in rows}:
        raise ValueError(f"schema {schema_id} is unknown or has no field count")
    # A one-branch union is written as branch 0 and the record.
    parts = [A.zigzag_long(F.lit(0).cast("long"))] if rows[0]["union"] else []
    for f in rows:
        if f["name"] == "count" and f["type"] == "long":
            parts.append(A.zigzag_long(F.col("count")))
        elif f["name"] == "count" or not f["has_default"]:
            raise ValueError(f"schema {schema_id}: field {f['name']} of type {f['type']} cannot be written from a counter")
        elif f["type"] == "string":
            parts.append(A.zigzag_text(F.lit(json.loads(f["default"]))))
        elif f["type"] in ("int", "long"):
            parts.append(A.zigzag_long(F.lit(json.loads(f["default"])).cast("long")))
        elif f["type"] == "boolean":
            parts.append(F.unhex(F.lit("01" if json.loads(f["default"]) else "00")))
        else:
            raise ValueError(f"schema {schema_id}: cannot write the default of field {f['name']}")
    return F.concat(*parts)


def encode_counters(records: DataFrame, registry: DataFrame, schema_id: int = 100001) -> tuple[DataFrame, DataFrame]:
    """Valid JSON counters to framed Avro values under a registered schema: ``(encoded, rejects)``.

    Everything is a column expression. Repeated rows appear once in both outputs.
    """
    count, error = counter_value(F.col("value"))
    d = records.select("partition", "offset", "key", "value", count.alias("count"), error.alias("error"))
    encoded = d.filter(F.col("count").isNotNull()).select(
        "partition", "offset", "key", A.frame(schema_id, counter_body(registry, schema_id)).alias("value"))
    rejects = d.filter(F.col("count").isNull()).select("partition", "offset", "value", "error")
    return encoded.distinct(), rejects.distinct()


def derive_subjects(records: DataFrame, registry: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Registry subject of each framed record under the three naming strategies."""
    framed, sid, _ = A.parse_frame(F.col("value"))
    ids = registry_ids(registry).select(F.col("schema_id").cast("long").alias("_sid"),
                                        A.record_name(F.col("schema")).alias("_name"))
    d = records.filter(F.col("value").isNotNull()).select("partition", "offset", framed.alias("_f"), sid.alias("_sid"))
    d = d.filter("_f").join(ids, "_sid")
    return d.select("partition", "offset", F.col("_sid").cast("int").alias("schema_id"),
                    F.lit(f"{topic}-value").alias("topic_subject"), F.col("_name").alias("record_subject"),
                    F.concat(F.lit(f"{topic}-"), F.col("_name")).alias("topic_record_subject"))


def validate_schema_ids(records: DataFrame, registry: DataFrame, subject: str = SUBJECT,
                        batch: str = "1 hour") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check each record's schema id against the subject, and accept or reject whole batches.

    A batch is the records of one partition in one time window. Returns
    ``(batches, accepted records, quarantined records)``.
    """
    framed, sid, _ = A.parse_frame(F.col("value"))
    allowed = (registry.filter(F.col("subject") == subject).select(F.col("schema_id").cast("long").alias("_sid"))
               .distinct().withColumn("_known", F.lit(True)))
    d = (records.filter(F.col("value").isNotNull())
         .withColumn("_sid", sid).withColumn("_f", framed)
         .join(allowed, "_sid", "left")
         .withColumn("_bad", ~F.col("_f") | F.col("_known").isNull())
         .withColumn("batch_start", F.window("timestamp", batch).getField("start")))
    batches = (d.select("partition", "offset", "batch_start", "_bad").distinct()
               .groupBy("partition", "batch_start")
               .agg(F.count(F.lit(1)).alias("records"), F.count_if("_bad").alias("bad_records"))
               .withColumn("accepted", F.col("bad_records") == 0))
    verdict = batches.select("partition", "batch_start", "accepted")
    tagged = d.join(verdict, ["partition", "batch_start"]).drop("_sid", "_f", "_known")
    tagged = tagged.dropDuplicates(["partition", "offset"])
    return (batches, tagged.filter("accepted").drop("accepted", "_bad"),
            tagged.filter(~F.col("accepted")).drop("accepted"))


def evolve_records(records: DataFrame, registry: DataFrame, reader_subject: str = SUBJECT,
                   reader_version: int = 2) -> tuple[DataFrame, DataFrame]:
    """Read records of several writer versions as one reader schema.

    Reader fields written by the writer take the written value (widened to
    the reader's type), missing ones take the reader's default, and a record
    lacking a field without default is rejected. Writer-only fields drop out.
    """
    reader = (registry.filter((F.col("subject") == reader_subject) & (F.col("version") == reader_version))
              .select(F.explode(A.record_fields(F.col("schema"))).alias("f"))
              .select("f.*").orderBy("pos").collect())
    if not reader:
        raise ValueError(f"no schema {reader_subject} version {reader_version}")
    good, bad = decode_framed(records, registry, T.StructType([]))
    keys = F.json_object_keys(F.col("_json"))
    cols, missing = [], F.lit(None).cast("string")
    for f in reader:
        spark_type = _SPARK_TYPES.get(f["type"], "string")
        written = F.get_json_object(F.col("_json"), f"$.{f['name']}").cast(spark_type) if spark_type != "string" \
            else F.get_json_object(F.col("_json"), f"$.{f['name']}")
        present = F.array_contains(keys, f["name"])
        if f["has_default"]:
            default = F.from_json(F.lit(f'{{"d":{f["default"]}}}'), f"d {spark_type}").getField("d")
            cols.append(F.when(present, written).otherwise(default).alias(f["name"]))
        else:
            cols.append(written.alias(f["name"]))
            missing = F.when(~present, F.lit(f"field {f['name']} missing and has no default")).otherwise(missing)
    d = good.select("partition", "offset", "schema_id", missing.alias("_missing"), *cols)
    d = d.distinct()
    accepted = d.filter(F.col("_missing").isNull()).drop("_missing")
    rejects = d.filter(F.col("_missing").isNotNull()).select("partition", "offset", F.col("_missing").alias("reason"))
    return accepted, rejects.unionByName(bad)


# Avro primitive names and the Spark types they read into.
_SPARK_TYPES = {"int": "int", "long": "bigint", "float": "float", "double": "double",
                "boolean": "boolean", "string": "string", "bytes": "string"}

# Allowed promotions of a written type to a reader type.
_WIDENING = [("int", "long"), ("int", "float"), ("int", "double"),
             ("long", "float"), ("long", "double"), ("float", "double")]


def can_read(reader_fields: DataFrame, writer_fields: DataFrame) -> DataFrame:
    """Whether each reader schema can read data of each writer schema, per (reader_id, writer_id).

    Inputs have ``(rid|wid, name, type, has_default)`` rows. Every reader
    field must exist in the writer with an equal or widenable type, or have
    a default.
    """
    widen = F.lit(False)
    for w, r in _WIDENING:
        widen = widen | ((F.col("w_type") == w) & (F.col("r_type") == r))
    j = reader_fields.join(writer_fields, ["pair", "name"], "left")
    ok = F.when(F.col("w_type").isNull(), F.col("r_default")).otherwise((F.col("w_type") == F.col("r_type")) | widen)
    return j.groupBy("pair").agg(F.bool_and(ok).alias("ok"))


def compatibility_audit(registry: DataFrame, records: DataFrame, subject: str = SUBJECT,
                        candidate_id: int = 100002, mode: str = "BACKWARD") -> DataFrame:
    """Judge a candidate schema against a subject's stored versions, and count affected records.

    BACKWARD: the candidate reads data of the stored version; FORWARD: the
    stored version reads candidate data; FULL: both; NONE: nothing checked.
    Plain modes check the latest version only, ``*_TRANSITIVE`` all of them.
    """
    mode = mode.upper()
    base = mode.replace("_TRANSITIVE", "")
    versions = registry.filter(F.col("subject") == subject).select("version", "schema_id", "schema").distinct()
    latest = versions.agg(F.max("version")).scalar()
    checked = F.lit(base != "NONE") & (F.lit(mode.endswith("_TRANSITIVE")) | (F.col("version") == latest))
    cand = registry_ids(registry).filter(F.col("schema_id") == candidate_id).select("schema").first()
    if cand is None:
        raise ValueError(f"unknown candidate schema id {candidate_id}")

    def fields(df, side):
        return df.select("version", F.explode(A.record_fields(F.col("schema"))).alias("f")).select(
            F.col("version").alias("pair"), F.col("f.name").alias("name"), F.col("f.type").alias(f"{side}_type"),
            F.col("f.has_default").alias(f"{side}_default"))

    stored = versions.select("version", "schema")
    # The candidate's text (one registry entry) set beside every stored version.
    cand_per_version = versions.select("version", F.lit(cand["schema"]).alias("schema"))
    back = can_read(fields(cand_per_version, "r"), fields(stored, "w").drop("w_default"))
    fwd = can_read(fields(stored, "r"), fields(cand_per_version, "w").drop("w_default"))
    verdicts = (versions.select(F.col("version").alias("pair"))
                .join(back.withColumnRenamed("ok", "back"), "pair", "left")
                .join(fwd.withColumnRenamed("ok", "fwd"), "pair", "left")
                .select("pair", F.coalesce("back", F.lit(True)).alias("back"), F.coalesce("fwd", F.lit(True)).alias("fwd")))
    verdict = {"BACKWARD": F.col("back"), "FORWARD": F.col("fwd"), "FULL": F.col("back") & F.col("fwd")}.get(
        base, F.lit(None).cast("boolean"))
    framed, sid, _ = A.parse_frame(F.col("value"))
    counts = (records.filter(F.col("value").isNotNull())
              .select("partition", "offset", framed.alias("_f"), sid.alias("_sid"))
              .filter("_f").distinct().groupBy("_sid").agg(F.count(F.lit(1)).alias("records")))
    return (versions.join(verdicts, versions["version"] == verdicts["pair"], "left")
            .join(counts, F.col("_sid") == F.col("schema_id").cast("long"), "left")
            .select("version", F.col("schema_id").cast("int").alias("schema_id"), checked.alias("checked"),
                    F.when(checked, verdict).alias("compatible"),
                    F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records")))


def _topic(spark, data_dir):
    """The binary counter topic as stored; each job drops repeats from its own (narrower) output."""
    return read_table(spark, data_dir, "topic_log").filter(F.col("topic") == TOPIC)


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "schema_versions").dropDuplicates(["subject", "version"])


def run_avro_decode_counters(spark, data_dir):
    return decode_counters(_topic(spark, data_dir), _registry(spark, data_dir))[0]


def run_avro_encode_counters(spark, data_dir, schema_id: int = 100001):
    recs = read_table(spark, data_dir, "topic_log").filter(F.col("topic") == "counters")
    return encode_counters(recs, _registry(spark, data_dir), schema_id)[0]


def run_derive_subjects(spark, data_dir):
    return derive_subjects(_topic(spark, data_dir), _registry(spark, data_dir)).distinct()


def run_validate_schema_ids(spark, data_dir):
    return validate_schema_ids(_topic(spark, data_dir), _registry(spark, data_dir))[0]


def run_evolve_counter_versions(spark, data_dir):
    return evolve_records(_topic(spark, data_dir), _registry(spark, data_dir))[0]


def run_compatibility_audit(spark, data_dir, subject: str = SUBJECT, candidate_id: int = 100002,
                            mode: str = "BACKWARD"):
    return compatibility_audit(_registry(spark, data_dir), _topic(spark, data_dir), subject, candidate_id, mode)
