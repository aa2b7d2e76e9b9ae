"""Encoding orders as JSON records loses nothing: decoding with the declared types gives the rows back."""

from __future__ import annotations

import datetime as dt
import decimal

from logweave.plans import web_orders


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_round_trip_over_the_whole_table(spark, sf001):
    web = spark.read.parquet(f"{sf001}/web_orders.parquet")
    encoded = web_orders.encode_orders(web)
    assert encoded.count() == web.count()
    back = web_orders.decode_orders(encoded)
    assert _rows(back) == _rows(web.select("orderid", "name", "items", "cost", "ordertime"))


def test_round_trip_keeps_odd_values(spark):
    rows = [("W1", "  Ünïcødé  ", ["a", None, "a"], decimal.Decimal("9999.99"),
             dt.datetime(2025, 3, 1, 12, 0, 0, 123456)),
            ("W2", None, None, None, None),
            ("W3", 'quote " and \\ backslash', [], decimal.Decimal("0.01"), dt.datetime(1970, 1, 1))]
    web = spark.createDataFrame(rows, "orderid string, name string, items array<string>, cost decimal(6,2), "
                                      "ordertime timestamp")
    encoded = web_orders.encode_orders(web)
    assert [r.key for r in encoded.orderBy("key").collect()] == ["W1", "W2", "W3"]
    assert _rows(web_orders.decode_orders(encoded)) == _rows(web)
