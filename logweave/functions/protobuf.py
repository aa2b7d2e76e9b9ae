"""Protobuf messages as columns, for any message that a Spark struct declares.

The fields of the struct are numbered from 1 in their order. A long is an
int64, a boolean a bool; doubles, strings, binaries and nested structs are the
types of that name (a nested struct is a message). As in proto3, a field that
holds its default (0, false, empty) is not written, and a missing field reads
as its default; only a nested message can be null.

Messages are written by column expressions. They are read a whole Arrow batch
at a time: each step reads the next field of every message in the batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from logweave.functions.serde import encode_double, varint
from logweave.session import ensure_workers_import

# A sensor reading with the device that sent it.
READING = T.StructType([
    T.StructField("device", T.StructType([
        T.StructField("deviceID", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ])),
    T.StructField("dateTime", T.LongType()),
    T.StructField("reading", T.DoubleType()),
])

# How a field's value is laid out: a base-128 number, eight bytes, a length and so many bytes, or four bytes.
NUMBER, EIGHT, SIZED, FOUR = 0, 1, 2, 5
LAYOUT = {T.LongType: NUMBER, T.BooleanType: NUMBER, T.DoubleType: EIGHT,
          T.StringType: SIZED, T.BinaryType: SIZED, T.StructType: SIZED}


# --- writing ------------------------------------------------------------------

def _sized(data: Column) -> Column:
    return F.concat(varint(F.length(data).cast("long")), data)


def _field(value: Column, kind: T.DataType) -> tuple[Column, Column]:
    """Whether a field is written, and its bytes."""
    if isinstance(kind, T.StructType):
        return value.isNotNull(), _sized(encode_message(value, kind))
    if isinstance(kind, T.LongType):
        return value != 0, varint(value)
    if isinstance(kind, T.BooleanType):
        return value, F.unhex(F.lit("01"))
    if isinstance(kind, T.DoubleType):
        data = encode_double(value, "<")
        return data != F.unhex(F.lit("00" * 8)), data
    data = F.encode(value, "UTF-8") if isinstance(kind, T.StringType) else value
    return F.length(data) > 0, _sized(data)


def encode_message(value: Column, schema: T.StructType) -> Column:
    """A struct column as Protobuf bytes; a null struct gives null."""
    parts = []
    for number, field in enumerate(schema.fields, 1):
        written, data = _field(value[field.name], field.dataType)
        tag = varint(F.lit(number << 3 | LAYOUT[type(field.dataType)]).cast("long"))
        parts.append(F.when(written, F.concat(tag, data)).otherwise(F.unhex(F.lit(""))))
    return F.when(value.isNotNull(), F.concat(*parts))


# --- reading ------------------------------------------------------------------

def _numbers(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The base-128 number at each position, the position after it, and whether it ends in time."""
    value, done = np.zeros(len(at), np.uint64), np.zeros(len(at), bool)
    for shift in range(0, 70, 7):
        open_ = ~done & (at < end)
        if not open_.any():
            break
        byte = np.where(open_, data[np.where(open_, at, 0)], 0)
        value |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
        at = at + open_
        done |= open_ & (byte < 0x80)
    return value, at, done


class Messages:
    """The messages of a batch, read field by field; the last value of a repeated field counts."""

    def __init__(self, schema: T.StructType, data: np.ndarray, bad: np.ndarray):
        self.schema, self.data, self.bad = schema, data, bad
        self.present = np.zeros(len(bad), bool)
        self.values = [Messages(f.dataType, data, bad) if isinstance(f.dataType, T.StructType)
                       else np.zeros((len(bad), 2), np.int64) if LAYOUT[type(f.dataType)] == SIZED
                       else np.zeros(len(bad), np.uint64) for f in schema.fields]

    def read(self, rows: np.ndarray, at: np.ndarray, end: np.ndarray) -> None:
        """Read the messages that lie between ``at`` and ``end``; rows that hold none are marked as bad."""
        self.present[rows] = True
        while (more := at < end).any():
            rows, at, end = rows[more], at[more], end[more]
            tag, at, good = _numbers(self.data, at, end)
            number, layout = tag >> np.uint64(3), (tag & np.uint64(7)).astype(int)
            value, after, whole = _numbers(self.data, at, end)
            size = np.minimum(value, np.uint64(len(self.data))).astype(np.int64)
            stop = np.select([layout == NUMBER, layout == EIGHT, layout == SIZED, layout == FOUR],
                             [after, at + 8, after + size, at + 4], end + 1)
            good &= (number > 0) & (stop <= end) & (whole | (layout == EIGHT) | (layout == FOUR))
            self.bad[rows[~good]] = True
            for i, field in enumerate(self.schema.fields):
                # A known number with another layout is skipped, like an unknown field.
                hit = good & (number == i + 1) & (layout == LAYOUT[type(field.dataType)])
                if isinstance(field.dataType, T.StructType):
                    self.values[i].read(rows[hit], after[hit], stop[hit])
                elif isinstance(field.dataType, T.DoubleType):
                    self.values[i][rows[hit]] = self.data[at[hit][:, None] + np.arange(8)].view("<u8")[:, 0]
                elif LAYOUT[type(field.dataType)] == SIZED:
                    self.values[i][rows[hit]] = np.stack([after[hit], stop[hit]], axis=1)
                else:
                    self.values[i][rows[hit]] = value[hit]
            rows, at, end = rows[good], stop[good], end[good]

    def _slices(self, spans: np.ndarray, text: bool) -> pa.Array:
        """Byte ranges as a column; rows whose text is not UTF-8 are marked as bad."""
        sizes = spans[:, 1] - spans[:, 0]
        ends = np.cumsum(sizes)
        picked = self.data[np.arange(sizes.sum()) + np.repeat(spans[:, 0] - ends + sizes, sizes)]
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(picked)])
        if not text:
            return found
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            texts = [v.decode("utf-8", "ignore") for v in found.to_pylist()]
            self.bad |= [t.encode() != v for t, v in zip(texts, found.to_pylist())]
            return pa.array(texts, pa.string())

    def column(self) -> pa.StructArray:
        columns = []
        for field, values in zip(self.schema.fields, self.values):
            kind = field.dataType
            if isinstance(kind, T.StructType):
                columns.append(values.column())
            elif LAYOUT[type(kind)] == SIZED:
                columns.append(self._slices(values, isinstance(kind, T.StringType)))
            else:
                columns.append(pa.array(values != 0 if isinstance(kind, T.BooleanType)
                                        else values.view(np.float64 if isinstance(kind, T.DoubleType) else np.int64)))
        return pa.StructArray.from_arrays(columns, fields=list(to_arrow_type(self.schema)), mask=pa.array(~self.present | self.bad))


def read_messages(values: pa.Array, schema: T.StructType) -> pa.StructArray:
    """A batch of messages as ``message`` and ``error``; one of them is null, both for a null value."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    # Eight spare bytes, so that a look-ahead never leaves the data.
    data = np.concatenate([np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)])
    rows = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
    messages = Messages(schema, data, np.zeros(len(values), bool))
    messages.read(rows, ends[:-1][rows], ends[1:][rows])
    found = messages.column()
    error = pa.array(np.where(messages.bad, "not a message of this type", None), pa.string())
    return pa.StructArray.from_arrays([found, error], names=["message", "error"])


def decode_message(value: Column, schema: T.StructType) -> Column:
    """Protobuf bytes as ``struct<message, error>``. Unknown fields are skipped; field groups are an error."""
    ensure_workers_import()

    def read(values: pa.Array) -> pa.Array:
        return read_messages(values, schema)

    return F.arrow_udf(read, T.StructType().add("message", schema).add("error", T.StringType()))(value)
