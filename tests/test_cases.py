"""Small hand-built cases: the behaviour each operator promises, edge rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.functions import avro as A
from logweave.functions.json import counter_value
from logweave.functions.text import is_blank, split_dash_record, split_first
from logweave.plans import order_joins, order_numbers, registry, users
from logweave.sources.topics import ENVELOPE_SCHEMA, compact_log

T0 = dt.datetime(2025, 3, 1, 0, 0, 0)


def log_df(spark, rows, topic="t"):
    """Envelope rows from (partition, offset, seconds after T0, key, value) tuples."""
    data = [(topic, p, o, T0 + dt.timedelta(seconds=s),
             None if k is None else k.encode(), None if v is None else v.encode()) for p, o, s, k, v in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def test_dash_lines(spark):
    lines = ["foo-bar", "bar-foo", "baz-bar", "great:weather", "a-b-c", "a-", "-a", "a--b", "---", "x\r"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    ok, key, value = split_dash_record(F.col("line"))
    got = [(r.ok, r.key, r.value) for r in df.select(ok.alias("ok"), key.alias("key"), value.alias("value")).collect()]
    assert got == [(True, "foo", "bar"), (True, "bar", "foo"), (True, "baz", "bar"), (True, None, "great:weather"),
                   (True, "a", "b"), (True, None, "a"), (True, "", "a"), (True, "a", ""), (False, None, None),
                   (True, None, "x\r")]


def test_first_delimiter_keeps_later_ones(spark):
    df = spark.createDataFrame([('6:{"a":1,"b":"x:y"}',), ("nodelim",)], "line string")
    key, value = split_first(F.col("line"), ":")
    got = [tuple(r) for r in df.select(key, value).collect()]
    assert got == [("6", '{"a":1,"b":"x:y"}'), (None, "nodelim")]


def test_blank_lines(spark):
    df = spark.createDataFrame([("",), (" \t\r",), (" ",), (" x ",)], "line string")
    assert [r[0] for r in df.select(is_blank(F.col("line"))).collect()] == [True, True, False, False]


def test_order_number_sample(spark):
    vals = ["orderNumber-1001", "orderNumber-5000", "orderNumber-999", "orderNumber-3330", "bogus-1",
            "bogus-2", "orderNumber-8400"]
    recs = log_df(spark, [(0, i, i, "order-key", v) for i, v in enumerate(vals)], "orders-basic")
    kept, rejects = order_numbers.order_number_stream(recs)
    assert [r.order_number for r in kept.orderBy("offset").collect()] == ["1001", "5000", "3330", "8400"]
    assert rejects.count() == 0
    table = order_numbers.order_number_table(recs)
    assert [(r.key, r.order_number) for r in table.collect()] == [("order-key", "8400")]
    changelog = order_numbers.order_number_changelog(recs).orderBy("offset")
    assert [r.order_number for r in changelog.collect()] == ["1001", "5000", None, "3330", None, None, "8400"]


def test_order_number_edges(spark):
    vals = ["orderNumber-1000", "orderNumber--5", "orderNumber-01001", "orderNumber-abc", "orderNumber- 12",
            "x-orderNumber-5", "orderNumber-١٢٣٤", "orderNumber-99999999999999999999",
            "orderNumber-+2000", "ORDERNUMBER-5000", None]
    recs = log_df(spark, [(0, i, i, "k", v) for i, v in enumerate(vals)], "orders-basic")
    kept, rejects = order_numbers.order_number_stream(recs)
    assert sorted(r.order_number for r in kept.collect()) == sorted(["01001", "١٢٣٤", "+2000"])
    assert sorted(r.offset for r in rejects.collect()) == [3, 4, 5, 7]


def test_table_latest_offset_wins_and_filter_removes(spark):
    recs = log_df(spark, [(0, 0, 100, "a", "orderNumber-5000"), (0, 1, 50, "a", "orderNumber-999"),
                          (0, 2, 10, "b", "orderNumber-2000"), (0, 3, 5, "b", "orderNumber-3000")], "orders-basic")
    table = {r.key: r.order_number for r in order_numbers.order_number_table(recs).collect()}
    assert table == {"b": "3000"}


def test_counter_validity(spark):
    vals = ['{"count":12}', '{"count":"12"}', '{"count":12.0}', '{"count":1e2}', '{"count":null}', "{}",
            "count=5", "", '{"count":99999999999999999999}', '{"count":-5,"x":[1]}', ' {"count":3} ',
            '[1]', '{"Count":4}', '{"count":7},{"note":"x"}', '{"count":7}]', '{"count":9223372036854775807}']
    df = spark.createDataFrame([(v.encode(),) for v in vals], "value binary")
    count, error = counter_value(F.col("value"))
    got = [(r.c, r.e is None) for r in df.select(count.alias("c"), error.alias("e")).collect()]
    want = [12, None, None, None, None, None, None, None, None, -5, 3, None, None, None, None, 9223372036854775807]
    assert [c for c, _ in got] == want
    assert [ok for _, ok in got] == [c is not None for c in want]


def _at(h, m, s=0.0):
    return dt.datetime(2025, 3, 1, h, m) + dt.timedelta(seconds=s)


@pytest.fixture()
def join_case(spark):
    a_schema = "partition int, offset long, timestamp timestamp, key string, " \
               "value struct<order_id:string, appliance_id:string, user_id:string, time:long>"
    e_schema = "partition int, offset long, timestamp timestamp, key string, " \
               "value struct<order_id:string, electronic_id:string, user_id:string, price:double, time:long>"
    u_schema = "partition int, offset long, timestamp timestamp, key string, " \
               "value struct<name:string, address:string, user_id:string>"
    a = spark.createDataFrame([(0, i, _at(10, 0), u, (o, "ap", u, 0)) for i, (u, o) in
                               enumerate([("u1", "a1"), ("u2", "a2"), ("u3", "a3")])], a_schema)
    e = spark.createDataFrame([(0, i, t, u, (o, "el", u, 1.0, 0)) for i, (u, o, t) in enumerate([
        ("u1", "e1", _at(9, 30)), ("u1", "e2", _at(10, 30)), ("u1", "e3", _at(10, 30, 0.001)),
        ("u2", "e4", _at(10, 10)), ("u4", "e5", _at(10, 0))])], e_schema)
    u = spark.createDataFrame([
        (0, 0, _at(9, 0), "u1", ("Ann", "x", "u1")), (0, 1, _at(10, 30), "u1", ("Anna", "x", "u1")),
        (0, 2, _at(9, 0), "u2", ("Bo", "y", "u2")), (0, 3, _at(10, 5), "u2", None)], u_schema)
    return a, e, u


def _pairs(df):
    return sorted(((r.appliance_order_id, r.electronic_order_id) for r in df.collect()),
                  key=lambda p: (p[0] or "", p[1] or ""))


def test_window_joins(join_case):
    a, e, _ = join_case
    inner = order_joins.pair_orders(a, e, how="inner")
    left = order_joins.pair_orders(a, e, how="left")
    outer = order_joins.pair_orders(a, e, how="outer")
    assert _pairs(inner) == [("a1", "e1"), ("a1", "e2"), ("a2", "e4")]
    assert _pairs(left) == _pairs(inner) + [("a3", None)]
    assert _pairs(outer) == [(None, "e3"), (None, "e5")] + _pairs(left)


def test_asof_and_lookup_joins(join_case):
    a, _, u = join_case
    versions = u.withColumnRenamed("key", "user_key")
    asof = {r.order_id: r.user_name for r in order_joins.orders_with_user(a, versions, "left").collect()}
    assert asof == {"a1": "Ann", "a2": "Bo", "a3": None}
    inner = {r.order_id for r in order_joins.orders_with_user(a, versions, "inner").collect()}
    assert inner == {"a1", "a2"}
    lookup = {r.order_id: r.user_name for r in order_joins.global_user_lookup(a, u).collect()}
    assert lookup == {"a1": "Anna", "a2": None, "a3": None}


def test_combined_orders(join_case):
    a, e, u = join_case
    got = sorted((r.appliance_order_id, r.electronic_order_id, r.user_name, r.time) for r in
                 order_joins.combined_orders(a, e, u.withColumnRenamed("key", "user_key")).collect())
    def ms(t):
        return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert got == [("a1", "e1", "Ann", ms(_at(10, 0))), ("a1", "e2", "Anna", ms(_at(10, 30))),
                   ("a2", "e4", "", ms(_at(10, 10)))]


def test_counter_avro_known_bytes(spark):
    df = spark.createDataFrame([(9,), (0,), (-1,), (1 << 40,), (-(1 << 63),), ((1 << 63) - 1,)], "c long")
    got = [bytes(r.v) for r in df.select(A.frame(100001, A.zigzag_long(F.col("c"))).alias("v")).collect()]
    assert got[0] == bytes.fromhex("00000186A112")
    for (c,), b in zip([(9,), (0,), (-1,), (1 << 40,), (-(1 << 63),), ((1 << 63) - 1,)], got):
        assert A.decode_body(b[5:], '{"type":"record","name":"T","fields":[{"name":"count","type":"long"}]}') \
            == {"count": c}


def test_avro_decode_rejects(spark):
    reg = spark.createDataFrame([("s", 1, 100001, "AVRO",
                                  '{"type":"record","name":"T","fields":[{"name":"count","type":"long"}]}')],
                                "subject string, version int, schema_id int, format string, schema string")
    vals = [bytes.fromhex("00000186A112"), bytes.fromhex("00000186A11212"), bytes.fromhex("000001870312"),
            b'{"count":1}', bytes.fromhex("00000186A1")]
    recs = spark.createDataFrame([("counters-avro", 0, i, T0, b"k", v) for i, v in enumerate(vals)], ENVELOPE_SCHEMA)
    good, bad = registry.decode_counters(recs, reg)
    assert [(r.offset, r["count"]) for r in good.collect()] == [(0, 9)]
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert set(reasons) == {1, 2, 3, 4}
    assert "left over" in reasons[1] and "unknown" in reasons[2] and "framing" in reasons[3]


V1 = '{"type":"record","name":"Tally","namespace":"n","fields":[{"name":"count","type":"long"}]}'
V2A = ('{"type":"record","name":"Tally","namespace":"n","fields":[{"name":"count","type":"long"},'
       '{"name":"region","type":"string"}]}')
V2B = ('{"type":"record","name":"Tally","namespace":"n","fields":[{"name":"count","type":"long"},'
       '{"name":"region","type":"string","default":""}]}')


def _registry(spark):
    return spark.createDataFrame(
        [("cv", 1, 1, "AVRO", V1), ("cv", 2, 3, "AVRO", V2B), ("staging", 1, 2, "AVRO", V2A)],
        "subject string, version int, schema_id int, format string, schema string")


def test_schema_evolution(spark):
    reg = _registry(spark)
    v1_body = bytes.fromhex("000000000112")
    v2_body = bytes.fromhex("0000000003120278")
    recs = spark.createDataFrame([("counters-avro", 0, 0, T0, b"k", v1_body), ("counters-avro", 0, 1, T0, b"k", v2_body)],
                                 ENVELOPE_SCHEMA)
    as_v2b, rej = registry.evolve_records(recs, reg, "cv", 2)
    assert {r.offset: (r["count"], r.region) for r in as_v2b.collect()} == {0: (9, ""), 1: (9, "x")}
    as_v1, _ = registry.evolve_records(recs, reg, "cv", 1)
    assert {r.offset: r["count"] for r in as_v1.collect()} == {0: 9, 1: 9}
    assert "region" not in as_v1.columns
    as_v2a, rej = registry.evolve_records(recs, reg, "staging", 1)
    assert [r.offset for r in as_v2a.collect()] == [1]
    assert [r.offset for r in rej.collect()] == [0]


def test_compatibility_modes(spark):
    reg = _registry(spark)
    recs = spark.createDataFrame([], ENVELOPE_SCHEMA)
    back = {r.version: (r.checked, r.compatible) for r in registry.compatibility_audit(reg, recs, "cv", 2).collect()}
    assert back == {1: (False, None), 2: (True, True)}
    trans = {r.version: r.compatible for r in
             registry.compatibility_audit(reg, recs, "cv", 2, "BACKWARD_TRANSITIVE").collect()}
    assert trans == {1: False, 2: True}
    fwd = {r.version: r.compatible for r in registry.compatibility_audit(reg, recs, "cv", 1, "FORWARD_TRANSITIVE")
           .collect()}
    assert fwd == {1: True, 2: True}
    none = {r.version: (r.checked, r.compatible) for r in registry.compatibility_audit(reg, recs, "cv", 2, "NONE")
            .collect()}
    assert none == {1: (False, None), 2: (False, None)}


def test_epoch_millis(spark):
    got = spark.range(1).select(F.timestamp_millis(F.lit(1617218319080)).alias("t")).first().t
    assert got.replace(tzinfo=None) == dt.datetime(2021, 3, 31, 19, 18, 39, 80000)


def test_compaction_is_idempotent(spark):
    recs = log_df(spark, [(0, 0, 5, "a", "1"), (0, 1, 1, "a", None), (0, 2, 2, "b", "2"), (0, 2, 2, "b", "2"),
                          (0, 3, 3, None, "x"), (1, 0, 0, "a", "3")])
    once = compact_log(recs)
    twice = compact_log(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted((r.partition, r.offset) for r in once.collect()) == [(0, 1), (0, 2), (0, 3), (1, 0)]


def test_users_by_name_keeps_old_names(spark):
    schema = "partition int, offset long, timestamp timestamp, key string, " \
             "value struct<name:string, address:string, user_id:string>"
    u = spark.createDataFrame([(0, 0, _at(9, 0), "u1", ("Ann", "x", "u1")), (0, 1, _at(9, 5), "u1", ("Anna", "x", "u1")),
                               (0, 2, _at(9, 1), "u2", ("Ann", "y", "u2")), (0, 3, _at(9, 9), "u3", None)], schema)
    got = {r.name: r.user_key for r in users.users_by_name(u).collect()}
    assert got == {"Ann": "u2", "Anna": "u1"}


def test_snapshot_merge_is_repeat_safe(spark, scratch):
    schema = "partition int, offset long, timestamp timestamp, key string, " \
             "value struct<name:string, address:string, user_id:string>"
    u = spark.createDataFrame([(0, 0, _at(9, 0), "u1", ("Ann", "x", "u1")), (0, 1, _at(9, 5), "u1", None),
                               (0, 2, _at(9, 1), "u2", ("Bo", "y", "u2")), (0, 3, _at(8, 0), "u2", ("Bob", "y", "u2")),
                               (0, 4, _at(9, 0), None, ("Zed", "z", "u9"))], schema)
    store = users.SnapshotStore(spark, scratch)
    first = u.filter(F.col("timestamp") < _at(9, 2))
    store.merge("one", first)
    store.merge("one", first)
    store.merge("two", u.filter(F.col("timestamp") >= _at(9, 2)))
    got = {r.key: r.name for r in store.table().collect()}
    assert got == {"u2": "Bob"}


def test_a_failed_read_is_not_an_empty_table(spark, scratch):
    from pyspark.errors import AnalysisException

    from logweave.session import stored

    assert stored(lambda: spark.read.parquet(f"{scratch}/nothing")) is None
    with pytest.raises(AnalysisException):
        stored(lambda: spark.sql("select missing_column"))


def test_a_merge_stopped_before_its_progress_entry_changes_nothing(spark, scratch):
    from logweave.plans.users import SnapshotStore

    schema = ("partition int, offset long, timestamp timestamp, key string, "
              "value struct<name:string,address:string,user_id:string>")

    def updates(names, offset):
        return spark.createDataFrame([(0, offset + i, None, k, (n, "a", k)) for i, (k, n) in enumerate(names.items())], schema)

    store = SnapshotStore(spark, f"{scratch}/store", buckets=2)
    store.merge("first", updates({f"u{i}": "old" for i in range(8)}, 0))
    # What a stopped merge leaves behind: a new version without a progress entry.
    updates({"u1": "lost"}, 50).selectExpr("*", "0 as bucket").write.partitionBy("bucket").parquet(f"{scratch}/store/table/version=1")
    assert {r.name for r in store.table().collect()} == {"old"}
    store.merge("second", updates({"u1": "new", "u9": "new"}, 100))
    store.merge("second", updates({"u2": "again"}, 200))
    assert sorted(r.key for r in store.table().where("name = 'new'").collect()) == ["u1", "u9"] and store.table().count() == 9


def test_counters_must_be_utf8(spark):
    from logweave.functions.json import counter_value

    rows = spark.createDataFrame([(b'{"count":1,"x":"\xff"}',), (b'{"count":1,"x":"\xc3\xa9"}',)], "value binary")
    assert [r[0] for r in rows.select(counter_value(rows.value)[0]).collect()] == [None, 1]
