"""Schema-tagged Avro values: framing, encoding and decoding.

A framed value is one zero byte, the schema id as four big-endian bytes, then
the Avro binary body. Framing and encoding of longs are plain column
expressions. Decoding a body against its writer schema needs a small
interpreter of the Avro binary format; it runs as an Arrow-batched pandas UDF
over whole columns and turns each body into JSON text, which Spark then reads
into typed columns. Spark's own ``from_avro`` can replace it where the Avro
package is installed.
"""

from __future__ import annotations

import functools
import json
import struct as _struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.serde import varint

# --- framing ----------------------------------------------------------------


def parse_frame(value: Column) -> tuple[Column, Column, Column]:
    """``(framed, schema_id, body)``: framed when byte 0 is 0x00 and four id bytes follow."""
    framed = F.coalesce((F.length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00"))),
                        F.lit(False))
    schema_id = F.when(framed, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long"))
    body = F.when(framed, value.substr(F.lit(6), F.length(value)))
    return framed, schema_id, body


def frame(schema_id: Column | int, body: Column) -> Column:
    """Prefix a body with the zero byte and the four-byte big-endian schema id."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(sid.cast("long")), 8, "0")), body)


def zigzag_long(value: Column) -> Column:
    """Avro encoding of a long: zig-zag, then little-endian base-128 groups of 7 bits."""
    return varint(F.shiftleft(value, 1).bitwiseXOR(F.shiftright(value, 63)))


def zigzag_text(value: Column) -> Column:
    """Avro encoding of a string: its length in UTF-8 bytes, then the bytes."""
    data = F.encode(value, "UTF-8")
    return F.concat(zigzag_long(F.length(data).cast("long")), data)


# --- decoding -----------------------------------------------------------------

class AvroError(ValueError):
    """A body that does not decode under its schema."""


@functools.lru_cache(maxsize=256)
def parse_schema(text: str):
    """Parse schema text once per task; named types are resolved by full name."""
    names: dict[str, object] = {}
    return _resolve(json.loads(text), None, names)


def _resolve(s, ns, names):
    if isinstance(s, str):
        if s in names:
            return names[s]
        full = f"{ns}.{s}" if ns and "." not in s else s
        return names.get(full, s)
    if isinstance(s, list):
        return ["union", [_resolve(b, ns, names) for b in s]]
    t = s["type"]
    if t in ("record", "error"):
        space = s.get("namespace", ns)
        full = f"{space}.{s['name']}" if space and "." not in s["name"] else s["name"]
        rec = ["record", []]
        names[full] = rec
        names[s["name"]] = rec
        rec[1].extend((f["name"], _resolve(f["type"], space, names)) for f in s["fields"])
        return rec
    if t == "enum":
        return ["enum", s["symbols"]]
    if t == "array":
        return ["array", _resolve(s["items"], ns, names)]
    if t == "map":
        return ["map", _resolve(s["values"], ns, names)]
    if t == "fixed":
        return ["fixed", s["size"]]
    return _resolve(t, ns, names)


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    while True:
        if pos >= len(buf):
            raise AvroError("body ends inside a number")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroError("number longer than ten bytes")
    return (acc >> 1) ^ -(acc & 1), pos


def _take(buf: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if n < 0 or pos + n > len(buf):
        raise AvroError("body ends inside a value")
    return buf[pos:pos + n], pos + n


def _read(schema, buf: bytes, pos: int):
    if isinstance(schema, str):
        if schema == "null":
            return None, pos
        if schema == "boolean":
            b, pos = _take(buf, pos, 1)
            return b[0] != 0, pos
        if schema in ("int", "long"):
            n, pos = _read_long(buf, pos)
            bits = 31 if schema == "int" else 63
            if not -(1 << bits) <= n < (1 << bits):
                raise AvroError(f"{schema} out of range")
            return n, pos
        if schema == "float":
            b, pos = _take(buf, pos, 4)
            return _struct.unpack("<f", b)[0], pos
        if schema == "double":
            b, pos = _take(buf, pos, 8)
            return _struct.unpack("<d", b)[0], pos
        if schema in ("bytes", "string"):
            n, pos = _read_long(buf, pos)
            b, pos = _take(buf, pos, n)
            if schema == "bytes":
                return b.hex(), pos
            try:
                return b.decode("utf-8"), pos
            except UnicodeDecodeError as e:
                raise AvroError("string is not UTF-8") from e
        raise AvroError(f"unknown type {schema}")
    kind = schema[0]
    if kind == "record":
        out = {}
        for name, ft in schema[1]:
            out[name], pos = _read(ft, buf, pos)
        return out, pos
    if kind == "union":
        i, pos = _read_long(buf, pos)
        if not 0 <= i < len(schema[1]):
            raise AvroError("union branch out of range")
        return _read(schema[1][i], buf, pos)
    if kind == "enum":
        i, pos = _read_long(buf, pos)
        if not 0 <= i < len(schema[1]):
            raise AvroError("enum symbol out of range")
        return schema[1][i], pos
    if kind in ("array", "map"):
        items = [] if kind == "array" else {}
        while True:
            n, pos = _read_long(buf, pos)
            if n == 0:
                return items, pos
            if n < 0:
                _, pos = _read_long(buf, pos)
                n = -n
            for _ in range(n):
                if kind == "array":
                    v, pos = _read(schema[1], buf, pos)
                    items.append(v)
                else:
                    k, pos = _read("string", buf, pos)
                    items[k], pos = _read(schema[1], buf, pos)
    if kind == "fixed":
        b, pos = _take(buf, pos, schema[1])
        return b.hex(), pos
    raise AvroError(f"unknown type {kind}")


def decode_body(body: bytes, schema_text: str) -> dict:
    """Decode exactly one value; leftover bytes are an error."""
    value, pos = _read(parse_schema(schema_text), body, 0)
    if pos != len(body):
        raise AvroError(f"{len(body) - pos} bytes left over after the value")
    return value


DECODED = T.StructType([T.StructField("json", T.StringType()), T.StructField("error", T.StringType())])


@F.pandas_udf(DECODED)
def avro_to_json(body: pd.Series, schema: pd.Series) -> pd.DataFrame:
    """Decode Avro bodies with their writer schemas into JSON text, or an error."""
    out_json, out_err = [], []
    for b, s in zip(body, schema):
        if b is None or s is None:
            out_json.append(None)
            out_err.append(None)
            continue
        try:
            out_json.append(json.dumps(decode_body(bytes(b), s), ensure_ascii=False))
            out_err.append(None)
        except (AvroError, ValueError, KeyError, TypeError) as e:
            out_json.append(None)
            out_err.append(f"bad body: {e}")
    return pd.DataFrame({"json": out_json, "error": out_err})


# Spark repeats a deterministic function for every column that uses its result; this keeps it to one call a row.
avro_to_json = avro_to_json.asNondeterministic()


# --- schema text, read by Spark ------------------------------------------------------

def record_schema(schema_text: Column) -> Column:
    """The record of a schema text as VARIANT; a one-branch union stands for its branch."""
    v = F.try_parse_json(schema_text)
    return F.when(F.ltrim(schema_text).startswith("["), F.try_variant_get(v, "$[0]", "variant")).otherwise(v)


def record_name(schema_text: Column) -> Column:
    """``namespace.name`` of a schema's record, or just ``name`` without a namespace."""
    rec = record_schema(schema_text)
    name = F.try_variant_get(rec, "$.name", "string")
    space = F.try_variant_get(rec, "$.namespace", "string")
    return F.when(space.isNotNull() & (space != ""), F.concat_ws(".", space, name)).otherwise(name)


def record_fields(schema_text: Column) -> Column:
    """The record's fields as ``array<struct<pos, name, type, has_default, default>>``.

    ``type`` is the type's name for a primitive and its JSON text otherwise;
    ``has_default`` is true when the field declares a default, even a null
    one; ``default`` is the default's JSON text.
    """
    fields = F.try_variant_get(record_schema(schema_text), "$.fields", "array<variant>")

    def one(f, i):
        t = F.try_variant_get(f, "$.type", "variant")
        d = F.try_variant_get(f, "$.default", "variant")
        return F.struct(i.alias("pos"), F.try_variant_get(f, "$.name", "string").alias("name"),
                        F.when(F.schema_of_variant(t) == "STRING", F.try_variant_get(t, "$", "string"))
                        .otherwise(F.to_json(t)).alias("type"),
                        d.isNotNull().alias("has_default"), F.to_json(d).alias("default"))
    return F.transform(fields, one)
