"""Record-level stream operators: filter, map values or whole records, user functions, joiners.

User logic is a function from columns to a column, so Catalyst sees it,
pushes filters through it and compiles it with the rest of the stage. Opaque
Python is the exception, wrapped as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from logweave.session import ensure_workers_import


def stream_filter(df: DataFrame, predicate: Callable[[Column, Column], Column]) -> DataFrame:
    """Keep records for which ``predicate(key, value)`` holds."""
    return df.filter(predicate(F.col("key"), F.col("value")))


def map_values(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace each value by ``fn(value)``; the key is kept and the value type may change."""
    return df.withColumn("value", fn(F.col("value")))


def map_records(df: DataFrame, fn: Callable[[Column, Column], tuple[Column, Column]]) -> DataFrame:
    """Replace key and value by ``fn(key, value)``; both new columns see the old row."""
    key, value = fn(F.col("key"), F.col("value"))
    return df.withColumns({"key": key, "value": value})


def apply_function(fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Wrap opaque Python ``fn(*pandas.Series) -> pandas.Series`` as a vectorised column function.

    Prefer column expressions; this is for logic Spark has no function for.
    """
    ensure_workers_import()
    return F.pandas_udf(fn, return_type)


def value_joiner(fn: Callable[[Column, Column, Column], Column], key: str, left: str, right: str,
                 out: str = "value") -> Callable[[DataFrame], DataFrame]:
    """A joiner ``fn(key, left_value, right_value)`` applied after a join; either side may be null."""
    def apply(joined: DataFrame) -> DataFrame:
        return joined.withColumn(out, fn(F.col(key), F.col(left), F.col(right)))
    return apply


def with_event_time(df: DataFrame, column: str = "timestamp", grace: str = "24 hours") -> DataFrame:
    """Declare ``column`` as event time with a grace period for late records.

    Window joins and keyed state then evict what can no longer match; a
    record later than the grace may be dropped, and the query's progress
    reports how many were (``numRowsDroppedByWatermark``).
    """
    return df.withColumn(column, F.col(column).cast("timestamp")).withWatermark(column, grace)


def reduce_by_key(df: DataFrame, key: str, order: list[str], value: str,
                  reducer: Callable[[object, object], object], out_type: str, bucket: Column) -> DataFrame:
    """Fold each key's values in ``order`` with an associative ``reducer`` (the first value seeds it).

    The fold runs in two levels so no key gathers all its records in one
    task: each ordered bucket of a key (``bucket`` never decreases along
    ``order``) is folded on its own, then the few bucket results of a key
    are folded in bucket order. Associativity is what makes the two levels
    equal to one left-to-right fold.
    """
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_o"])
        acc = None
        for v in pdf["_v"]:
            acc = v if acc is None else reducer(acc, v)
        return pd.DataFrame({"_k": [pdf["_k"].iloc[0]], "_b": [pdf["_b"].iloc[0]], "_v": [acc]})

    ensure_workers_import(df.sparkSession)
    ranked = df.select(F.col(key).alias("_k"), bucket.alias("_b"), F.col(value).alias("_v"),
                       F.row_number().over(Window.partitionBy(key, bucket).orderBy(*order)).alias("_o"))
    schema = f"_k {df.schema[key].dataType.simpleString()}, _b long, _v {out_type}"
    partial = ranked.groupBy("_k", "_b").applyInPandas(fold, schema)
    final = partial.withColumnRenamed("_b", "_o").withColumn("_b", F.lit(0).cast("long"))
    total = final.groupBy("_k").applyInPandas(fold, schema)
    return total.select(F.col("_k").alias(key), F.col("_v").alias(value))


def _fold(batches: Iterator[pa.RecordBatch], f: Callable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    folded = ((key, reduce(f, (row[1] for row in group))) for key, group in groupby(rows, lambda row: row[0]))
    while part := list(islice(folded, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def fold_by_key(df: DataFrame, key: str, order: list[str], value: str, f: Callable[[object, object], object],
                out_type: str) -> DataFrame:
    """Fold each key's values in ``order`` with any function ``f(result so far, next value)``; the first value starts it.

    Unlike ``reduce_by_key``, ``f`` needs not be associative, so a key's values
    pass one task in order. They stream through it: a task holds one result and
    a batch of rows, however many rows the key has.
    """
    ensure_workers_import(df.sparkSession)
    schema = StructType.fromDDL(f"`{key}` {df.schema[key].dataType.simpleString()}, `{value}` {out_type}")
    ordered = df.repartition(key).sortWithinPartitions(key, *order).select(key, value)
    return ordered.mapInArrow(partial(_fold, f=f, schema=to_arrow_schema(schema)), schema)
