"""Binary counter decoding equals a plain record-by-record decoder over the whole topic."""

from __future__ import annotations

import json

import duckdb
import pytest

from logweave.plans import registry


def _varint(b: bytes, i: int) -> tuple[int, int]:
    acc = shift = 0
    while True:
        if i >= len(b):
            raise ValueError("cut")
        x = b[i]
        i += 1
        acc |= (x & 0x7F) << shift
        if not x & 0x80:
            return (acc >> 1) ^ -(acc & 1), i
        shift += 7


def _expected(sf_dir: str) -> dict:
    con = duckdb.connect()
    rows = con.execute(f"""SELECT DISTINCT "partition", "offset", key, value FROM '{sf_dir}/topic_log.parquet'
                           WHERE topic = 'counters-avro' AND value IS NOT NULL""").fetchall()
    schemas = {sid: json.loads(s) for sid, s in
               con.execute(f"SELECT schema_id, schema FROM '{sf_dir}/schema_versions.parquet'").fetchall()}
    out = {}
    for p, o, k, v in rows:
        if len(v) < 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in schemas:
            continue
        sc = schemas[sid][0] if isinstance(schemas[sid], list) else schemas[sid]
        try:
            i, rec = 5, {}
            for f in sc["fields"]:
                if f["type"] == "long":
                    rec[f["name"]], i = _varint(v, i)
                else:
                    n, i = _varint(v, i)
                    if n < 0 or i + n > len(v):
                        raise ValueError("cut")
                    rec[f["name"]] = v[i:i + n].decode()
                    i += n
            if i != len(v):
                raise ValueError("left over")
        except (ValueError, UnicodeDecodeError):
            continue
        out[(p, o)] = (None if k is None else k.decode(), sid, rec.get("count"), rec.get("region"))
    return out


def test_decode_matches_plain_decoder(spark, sf001):
    got = {(r.partition, r.offset): (r.key, r.schema_id, r["count"], r.region)
           for r in registry.run_avro_decode_counters(spark, sf001).collect()}
    assert got == _expected(sf001)
