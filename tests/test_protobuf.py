"""Protobuf messages equal those of the public Protobuf library, in both directions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from logweave.functions.protobuf import READING, decode_message, encode_message


@pytest.fixture(scope="module")
def reading_class():
    """The sensor reading as a class of the Protobuf library."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    file = descriptor_pb2.FileDescriptorProto(name="reading.proto", package="test", syntax="proto3")
    kinds = descriptor_pb2.FieldDescriptorProto
    device, reading = file.message_type.add(name="Device"), file.message_type.add(name="Reading")
    device.field.add(name="deviceID", number=1, type=kinds.TYPE_STRING)
    device.field.add(name="enabled", number=2, type=kinds.TYPE_BOOL)
    reading.field.add(name="device", number=1, type=kinds.TYPE_MESSAGE, type_name=".test.Device")
    reading.field.add(name="dateTime", number=2, type=kinds.TYPE_INT64)
    reading.field.add(name="reading", number=3, type=kinds.TYPE_DOUBLE)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("test.Reading"))


READINGS = [
    (("dev-1", True), 1735689600000, 21.5), (("", False), 0, 0.0), (None, -1, -0.0), (("grün 🌡" * 40, True), 2 ** 63 - 1, math.inf),
    (("x", False), -2 ** 63, math.nan), ((None, None), None, None), (None, 127, 5e-324), (("y", True), 128, -1e300),
]


def test_written_bytes_equal_the_library(spark, reading_class):
    def bytes_of(device, time, value):
        m = reading_class()
        if device is not None:
            m.device.SetInParent()
            m.device.deviceID, m.device.enabled = device[0] or "", bool(device[1])
        m.dateTime, m.reading = time or 0, 0.0 if value is None else value
        return m.SerializeToString()

    rows = spark.createDataFrame([(i, r) for i, r in enumerate([*READINGS, None])], f"id int, r {READING.simpleString()}")
    got = {r.id: None if r.v is None else bytes(r.v) for r in rows.select("id", encode_message(F.col("r"), READING).alias("v")).collect()}
    assert got.pop(len(READINGS)) is None
    assert [got[i] for i in range(len(READINGS))] == [bytes_of(*r) for r in READINGS]


def test_read_messages_equal_the_library(spark, reading_class):
    rnd = random.Random(5)
    whole = reading_class(dateTime=300, reading=1.5, device={"deviceID": "dev-7", "enabled": True}).SerializeToString()
    other_time = reading_class(dateTime=9).SerializeToString()
    only_enabled = reading_class(device={"enabled": True}).SerializeToString()
    only_name = reading_class(device={"deviceID": "later"}).SerializeToString()
    values = [b"", whole, whole + other_time, only_enabled + only_name, whole[:-1], b"\x0a\x04\x0a\x02\xff\xfe",
              b"\x7a\x03abc" + whole, b"\x15abcd" + whole, b"\x10" + b"\xff" * 10, b"\x00\x01", b"\x0a\xff\xff\xff\xff\x0f"]
    # Damaged messages, made up for the test: one byte of a good message changed.
    for _ in range(400):
        damaged = bytearray(whole)
        damaged[rnd.randrange(len(whole))] = rnd.randrange(256)
        values.append(bytes(damaged))

    def library(value):
        m = reading_class()
        try:
            m.ParseFromString(value)
        except Exception:
            return None
        return (m.device.deviceID, m.device.enabled) if m.HasField("device") else None, m.dateTime, m.reading

    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*values, None])], "id int, v binary").coalesce(1)
    got = {r.id: r.d for r in rows.select("id", decode_message(F.col("v"), READING).alias("d")).collect()}
    last = got.pop(len(values))
    assert last.message is None and last.error is None
    for i, value in enumerate(values):
        want, found = library(value), got[i].message
        assert (found is None) == (got[i].error is not None), value
        assert repr(want) == repr(found and (found.device and tuple(found.device), found.dateTime, found.reading)), value
