"""Payload decoders on JSON texts in odd forms, made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.functions.json import counter_value
from logweave.plans import lines, payloads

# A text after the object, members that stand twice, and look-alikes of other JSON values.
COUNTERS = {
    b'{"count":7}': 7, b' {"note":{"a":1,"a":2},"note":"y","count": 8}\n': 8, b'{"count":7},{"note":"x"}]': None, b'{"count":7}]': None,
    b'{"count":7},{"end of text":1}]': None, b'{"count":7} 1': None, b'[{"count":7}]': None, b'7': None, b'"count"': None, b'null': None,
    b'{"count":7.0}': None, b'{"Count":7}': None, b'{"count":7,"count":8}': None, b'{"count":9223372036854775808}': None, b'\xff{"count":7}': None,
    b'{"x":"\xff","count":7}': None, b'': None, b'{}': None, b"{'count':7}": None, b'{"count":-9223372036854775808, "x": []}': -(1 << 63),
}


def test_counters_are_one_json_object(spark):
    table = spark.createDataFrame(list(enumerate(COUNTERS)), "i int, value binary")
    count, error = counter_value(F.col("value"))
    found = {list(COUNTERS)[r.i]: (r.n, r.e is None) for r in table.select("i", count.alias("n"), error.alias("e")).collect()}
    assert found == {text: (n, n is not None) for text, n in COUNTERS.items()}


def test_page_views_pass_over_other_members(spark):
    rows = [(b'{"x":1,"x":2,"viewtime":5,"userid":"u","pageid":7}', (5, "u", None)), (b'{"userid":"u"},{"x":1}]', None),
            (b'{"userid":"\xff"}', None), (b'[1]', None), (b' {} ', (None, None, None))]
    table = spark.createDataFrame([(0, i, None, v) for i, (v, _) in enumerate(rows)], "partition int, offset long, key binary, value binary")
    views, rejects = payloads.decode_pageviews(table.withColumn("timestamp", F.current_timestamp()))
    assert {r.offset: (r.viewtime, r.userid, r.pageid) for r in views.collect()} == {i: w for i, (_, w) in enumerate(rows) if w}
    assert {r.offset for r in rejects.collect()} == {i for i, (_, w) in enumerate(rows) if not w}


def test_order_details_pass_over_other_members(spark):
    fit = '"number":1,"date":2,"shipping_address":"a","subtotal":1.5,"shipping_cost":2,"tax":1e1,"grand_total":0'
    texts = [f'k:{{"x":1,"x":2,{fit}}}', f'k:{{{fit}}}]', f'{{{fit}}}', 'k:{"number":1}', f'k:{{{fit.replace("1.5", "null")}}}']
    table = spark.createDataFrame([("in/detail/a", i, t) for i, t in enumerate(texts)], "file string, line_no long, line string")
    admitted, rejects = lines.conform_order_details(table)
    assert [(r.line_no, r.key, str(r.order_date), r.subtotal, r.tax) for r in admitted.collect()] == [(0, "k", "1970-01-03", 1.5, 10.0)]
    assert {r.line_no: r.reason for r in rejects.collect()}.keys() == {1, 2, 3, 4}


@pytest.mark.parametrize("kind, body, records", [
    (payloads.JSON_V2, '{"x":1,"x":2,"records":[{"key":"a","value":{"count":1,"y":1,"y":2}},{"key":5,"value":{"count":2}}]}', [("a", 1), (None, 2)]),
    (payloads.JSON_V2, '{"records":null}', []), (payloads.JSON_V2, '{"records":[]}', []), (payloads.JSON_V2, '{"records":"x"}', None),
    (payloads.JSON_V2, '{"x":1}', None), (payloads.JSON_V2, '{"records":[{"value":{"count":"1"}}]}', None), (payloads.JSON_V2, '{"records":[]}]', None),
    (payloads.JSON_V2, '{"records":[{"value":{"count":1}},null]}', None), (payloads.JSON_V2, '{"records":[{"value":{"count":1}},', None),
    (payloads.AVRO_V2, '{"value_schema_id":4,"records":[{"value":{"TallyInfo":{"count":3}}}]}', [(None, 3)]),
    (payloads.AVRO_V2, '{"records":[{"value":{"count":3}}]}', None),
    (payloads.SINGLE, '{"key":{"type":"STRING","data":"k"},"value":{"type":"JSON","data":{"count":4}}}', [("k", 4)]),
    (payloads.SINGLE, '{"records":[{"value":{"count":1}}]}', None)])
def test_produce_bodies(spark, kind, body, records):
    table = spark.createDataFrame([(1, "t", kind, body)], "request_id long, topic string, content_type string, body string")
    found, status = payloads.unpack_produce_requests(table)
    assert [(r.key, r["count"]) for r in sorted(found.collect(), key=lambda r: r.record_index)] == (records or [])
    assert status.first().status == ("rejected" if records is None else "accepted") and status.first().records == (records and len(records) or (0 if records == [] else None))
