"""Primitive serdes: values to and from the bytes clients write.

Text is UTF-8; integers and longs are big-endian two's complement (4 and 8
bytes); floats and doubles are big-endian IEEE 754. Text and integers are
column expressions; floating point has no byte-level function in Spark and
goes through a small Arrow-batched UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.session import ensure_workers_import

_WIDTH = {"int": 4, "long": 8}


def encode_string(col: Column) -> Column:
    return F.encode(col, "UTF-8")


def decode_string(col: Column) -> Column:
    return F.decode(col, "UTF-8")


def encode_integer(col: Column, kind: str = "long") -> Column:
    """A big-endian two's-complement integer of 4 (``int``) or 8 (``long``) bytes."""
    digits = _WIDTH[kind] * 2
    text = F.hex(col.cast("long"))
    # hex() of a negative long has 16 digits; an int keeps its low 8 of them.
    return F.unhex(F.lpad(F.substring(F.lpad(text, 16, "0"), 17 - digits, digits), digits, "0"))


def decode_integer(col: Column, kind: str = "long") -> Column:
    """Bytes written by ``encode_integer``; null when the length is wrong."""
    width = _WIDTH[kind]
    unsigned = F.conv(F.hex(col), 16, 10).cast("decimal(20,0)")
    half = F.lit(str(2 ** (8 * width - 1))).cast("decimal(20,0)")
    full = F.lit(str(2 ** (8 * width))).cast("decimal(20,0)")
    signed = F.when(unsigned >= half, unsigned - full).otherwise(unsigned)
    target = "int" if kind == "int" else "bigint"
    return F.when(F.length(col) == width, signed.cast(target))


def varint(value: Column) -> Column:
    """A long, read as unsigned, in little-endian groups of 7 bits; all bytes but the last have their top bit set."""
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(value, 7 * i)
        more = (F.shiftrightunsigned(value, 7 * (i + 1)) != 0) if i < 9 else F.lit(False)
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        keep = F.lit(True) if i == 0 else (rest != 0)
        parts.append(F.when(keep, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def _write_floats(values: pa.Array, kind: str) -> pa.Array:
    """Numbers as fixed-width bytes, a whole batch at once; ``kind`` is a numpy type such as ``>f8``."""
    data = values.fill_null(0).to_numpy(zero_copy_only=False).astype(kind)
    packed = pa.Array.from_buffers(pa.binary(data.itemsize), len(data), [None, pa.py_buffer(data.tobytes())])
    return pc.if_else(values.is_valid(), packed.cast(pa.binary()), None)


def _read_floats(values: pa.Array, kind: str) -> pa.Array:
    """The numbers that ``_write_floats`` wrote; null for bytes of another width."""
    width = np.dtype(kind).itemsize
    fits = pc.equal(pc.binary_length(values), width).fill_null(False)
    packed = pc.if_else(fits, values, pa.scalar(bytes(width), values.type)).cast(pa.binary(width))
    data = np.frombuffer(packed.buffers()[1], kind, len(packed), packed.offset * width)
    return pc.if_else(fits, pa.array(data.astype(data.dtype.newbyteorder("="))), None)


def _float_column(step, kind: str, out: T.DataType, col: Column) -> Column:
    ensure_workers_import()

    def convert(values: pa.Array) -> pa.Array:
        return step(values, kind)

    return F.arrow_udf(convert, out)(col)


def encode_double(col: Column, order: str = ">") -> Column:
    """Eight bytes of a double, NaN, infinities and -0.0 included; ``order`` ``<`` puts the low byte first."""
    return _float_column(_write_floats, f"{order}f8", T.BinaryType(), col.cast("double"))


def decode_double(col: Column, order: str = ">") -> Column:
    return _float_column(_read_floats, f"{order}f8", T.DoubleType(), col)


def encode_float(col: Column, order: str = ">") -> Column:
    """Four bytes of a float."""
    return _float_column(_write_floats, f"{order}f4", T.BinaryType(), col.cast("float"))


def decode_float(col: Column, order: str = ">") -> Column:
    return _float_column(_read_floats, f"{order}f4", T.FloatType(), col)


@dataclass(frozen=True)
class Serde:
    """A value format of one's own: a column function that writes bytes and one that reads them.

    ``read`` gives null for bytes that are not in the format, and reading
    what ``write`` gave returns the value.
    """

    write: Callable[[Column], Column]
    read: Callable[[Column], Column]

    def recode(self, value: Column, target: Serde) -> Column:
        """Bytes of this format as bytes of another one; null where they do not decode."""
        return target.write(self.read(value))


LONG = Serde(encode_integer, decode_integer)
