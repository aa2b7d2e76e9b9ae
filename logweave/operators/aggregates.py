"""Running (prefix) aggregates that scale with skew.

A running aggregate over ``Window.partitionBy(key).orderBy(...)`` puts every
row of a key in one task, and an unpartitioned window puts the whole input
in one task. ``running_aggregate`` avoids both: rows are cut into ordered
buckets of bounded size, each bucket is ordered and aggregated on its own,
the bucket totals (a table that is small by construction) get their own
prefix, and that carry is joined back. A key holding a third of all rows is
then spread over many tasks, and the result is exactly the per-row window.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per ordered bucket when bucketing by a dense position such as an offset.
DEFAULT_BUCKET_SPAN = 1 << 20
# Rows per ordered bucket when bucketing by time.
DEFAULT_BUCKET_ROWS = 1 << 17
# Buckets by time that one input is cut into at most.
MOST_BUCKETS = 1 << 12


def offset_bucket(col: str = "offset", span: int = DEFAULT_BUCKET_SPAN) -> Column:
    """A bucket of consecutive offsets; it holds at most ``span`` records of a partition."""
    return F.floor(F.col(col) / F.lit(span)).cast("long")


def _position(borders: list[int], col: Column) -> Column:
    """How many of the ascending ``borders`` lie at or below the column's value, by binary search."""
    # Written as one text, so that the plan holds one constant however many borders there are.
    constant = F.split(F.lit(",".join(map(str, borders))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(borders).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(constant, at + step - 1) <= col, at + step).otherwise(at))


def time_bucket(df: DataFrame, col: str, sample: DataFrame | None = None, rows: int = DEFAULT_BUCKET_ROWS,
                ties: tuple[str, str] | None = None) -> Column:
    """A bucket of about ``rows`` rows with neighbouring values in a whole-number column.

    Borders are approximate quantiles, so neither a few far values nor a burst
    makes a bucket larger than planned. Above ``MOST_BUCKETS`` times ``rows``
    rows the buckets grow instead of their number. One value that fills
    buckets of its own is cut further if ``ties`` names the partition and the
    offset that order its rows. Only this column is read for the borders; it
    may come from a cheaper ``sample`` frame (for example the raw scan before
    decoding).
    """
    src = df if sample is None else sample
    shares = [i / MOST_BUCKETS for i in range(1, MOST_BUCKETS)]
    n, found = src.agg(F.count(col), F.percentile_approx(col, shares, 10 * MOST_BUCKETS)).first()
    step = max(MOST_BUCKETS * rows // max(n, 1), 1)
    # A few rows get one border too: a constant bucket would leave later joins on it without a key.
    borders = (found or [])[step - 1::step] or (found or [0])[-1:]
    at = _position(sorted(set(borders)), F.col(col))
    crowded = sorted({a for a, b in pairwise(borders) if a == b})
    if not ties or not crowded:
        return at
    partition, offset = ties
    apart = F.col(col).isin(crowded)
    # Rows of the crowded value come before the others of its bucket.
    return F.struct(at, ~apart, F.when(apart, F.col(partition)), F.when(apart, offset_bucket(offset, rows)))


def _agg(how: str, c: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "count": F.count}[how](c)


def running_aggregate(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      bucket: Column | str, value: Column | None, how: str, out: str,
                      inclusive: bool = True, skip: Column | None = None,
                      drop_repeats: bool = False) -> DataFrame:
    """Add ``out`` = sum, max or count of ``value`` over earlier rows of the group.

    ``order_cols`` give a total order within each group. ``bucket`` must never
    decrease along that order. With ``inclusive`` the row itself counts.
    Rows where ``skip`` is true contribute nothing but still get a result.
    With ``drop_repeats``, rows whose order key equals the previous row's are
    repeated deliveries of one record: they count once and leave the output,
    which spares a separate de-duplicating shuffle of the input.

    ``bucket`` may name a column of ``df``. If it and the group columns are
    declared as never null, the rows stay in the task and order of their
    bucket, and a further running aggregate over them needs no shuffle or sort.
    """
    b = bucket if isinstance(bucket, str) else "_bucket"
    v = F.lit(1) if value is None else value
    if skip is not None:
        v = F.when(~skip, v)
    how_local = "sum" if how == "count" else how
    data = df if isinstance(bucket, str) else df.withColumn(b, bucket)
    w_order = Window.partitionBy(*group_cols, b).orderBy(*order_cols)
    if drop_repeats:
        # Column by column: a struct of them would travel through the shuffle beside them.
        same = [F.lag(c).over(w_order).eqNullSafe(F.col(c)) for c in order_cols]
        data = data.withColumn("_rep", reduce(and_, same, F.row_number().over(w_order) > 1))
        v = F.when(~F.col("_rep"), v)
    data = data.withColumn("_v", v if how != "count" else F.when(v.isNotNull(), 1).otherwise(0))
    frame_end = Window.currentRow if inclusive else -1
    w_local = w_order.rowsBetween(Window.unboundedPreceding, frame_end)
    local = data.withColumn("_local", _agg(how_local, F.col("_v")).over(w_local))
    if drop_repeats:
        local = local.filter(~F.col("_rep")).drop("_rep")

    # One row per group and bucket, so the window over a whole group stays small.
    totals = local.groupBy(*group_cols, b).agg(_agg(how_local, F.col("_v")).alias("_total"))
    w_carry = (Window.partitionBy(*group_cols).orderBy(b)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.withColumn("_carry", _agg(how_local, F.col("_total")).over(w_carry)).drop("_total")

    names = [*group_cols, b]
    carry = carry.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(names)], "_carry")
    if isinstance(bucket, str) and not any(data.schema[c].nullable for c in names):
        # Plain equality leaves the rows in their task, and hashing the carry in their order. It holds at most one narrow
        # row per group and bucket, and none for a group's first bucket.
        same = [F.col(c) == F.col(f"_c{i}") for i, c in enumerate(names)]
        carry = carry.dropna(subset="_carry").hint("shuffle_hash")
    else:
        # Null groups and buckets carry over like any other.
        same = [F.col(c).eqNullSafe(F.col(f"_c{i}")) for i, c in enumerate(names)]
    joined = local.join(carry, same, "left").drop(*[f"_c{i}" for i in range(len(names))])
    if how_local == "sum":
        result = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
        if how == "count":
            result = F.coalesce(result, F.lit(0))
    else:
        result = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, result).drop("_bucket", "_v", "_local", "_carry")
