"""Continuous joins whose result may change when a late record arrives.

Joins with the user table keep a user's versions by key, and only those that an
order within the grace period can still need. Each batch writes what it adds or replaces under its own id, and a reader
function gives the current result. A rerun of a batch replaces its rows, so
batch boundaries, stops and restarts do not show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import asof_join, window_join
from logweave.operators.tables import LOG_ORDER
from logweave.plans.order_joins import WITHIN_MS, appliance_side, electronic_side
from logweave.session import new_run_dir, stored
from logweave.sources.store import KeyedStore
from logweave.streaming import runner

# The columns that both order topics have under names of their own, and their common names in the stored arrivals.
SIDES = {"a": ["a_key", "a_ts", "a_partition", "a_offset", "appliance_order_id", "a_name", "appliance_id"],
         "e": ["e_key", "e_ts", "e_partition", "e_offset", "electronic_order_id", "e_name"]}
RECORD = ["key", "ts", "partition", "offset", "order_id", "user_name", "appliance_id"]
# How far behind the newest record an order may come and still find its user.
GRACE_MS = 24 * 3600 * 1000


def _tagged(orders: DataFrame, side: str) -> DataFrame:
    return orders.select(F.lit(side).alias("side"), *[F.col(c).alias(n) for c, n in zip(SIDES[side], RECORD) if c in orders.columns])


def _users(updates: DataFrame) -> DataFrame:
    """Versions of users, to be stored with the orders; a delete has no ``user``."""
    user = F.when(F.col("value").isNotNull(), F.struct("value.name", "value.address"))
    return updates.filter(F.col("key").isNotNull()).select(
        F.lit("u").alias("side"), "key", F.col("timestamp").alias("ts"), "partition", "offset", user.alias("user"))


def _side(records: DataFrame, side: str) -> DataFrame:
    return records.filter(F.col("side") == side).select(
        *[F.col(n).alias(c) for c, n in zip(SIDES[side], RECORD) if n in records.columns])


def _store(batch: DataFrame, batch_id: int, out: str) -> tuple[DataFrame, DataFrame]:
    """Store a batch's records beside the output; return them and those of earlier batches.

    A record that is delivered again is left out here, while it is one row, so
    that the many pairs it may be part of never have to be compared with each other.
    """
    path, spark = f"{out}/_arrived", batch.sparkSession
    new, before = batch.distinct(), stored(lambda: runner.read_batches(spark, path))
    if before is not None:
        first, last = batch.agg(*[f(F.unix_micros("ts")) for f in (F.min, F.max)]).first()
        if first is not None:
            # Copies have the same time, so the files' statistics find them.
            same_time = before.filter((F.col("batch_id") < batch_id) & F.col("ts").between(_time(first), _time(last)))
            new = batch.subtract(same_time.select(*batch.columns))
    runner.batch_writer(path)(new.sortWithinPartitions("ts"), batch_id)
    arrived = runner.read_batches(spark, path)
    return arrived.filter(F.col("batch_id") == batch_id), arrived.filter(F.col("batch_id") < batch_id)


def _near(new: DataFrame, old: DataFrame, within_ms: int) -> DataFrame | None:
    """The old orders near the new ones in time, which the files' statistics find; None if there are none."""
    at = F.unix_micros("ts")
    first, last = new.filter(F.col("side") != "u").agg(F.min(at), F.max(at)).first()
    if first is None:
        return None
    near = old.filter((F.col("side") != "u") & F.col("ts").between(_time(first - within_ms * 1000), _time(last + within_ms * 1000)))
    return None if near.isEmpty() else near


def _new_pairs(new: DataFrame, near: DataFrame | None, within_ms: int, how: str) -> DataFrame:
    """The pairs that new orders complete; with ``how="outer"`` also new orders that pair with no other new one.

    ``across`` tells the pairs of a new order and one of the old orders ``near`` it.
    """
    def join(a: DataFrame, e: DataFrame, kind: str) -> DataFrame:
        return window_join(_side(a, "a"), _side(e, "e"), "a_key", "e_key", "a_ts", "e_ts", within_ms, kind)

    pairs = join(new, new, how).withColumn("across", F.lit(False))
    if near is None:
        return pairs
    across = join(new, near, "inner").unionByName(join(near, new, "inner"))
    return pairs.unionByName(across.withColumn("across", F.lit(True)))


def _time(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


class UserVersions:
    """The user table of a continuous join, as far back as orders within the grace period can need it.

    ``horizon`` lies the grace period before the newest record of the earlier
    batches. Of each user's versions up to there only the last is kept, so
    the store grows with the users and their recent changes, not with the log.
    """

    def __init__(self, new: DataFrame, batch_id: int, out: str, grace_ms: int):
        """Take in the user versions among a batch's ``new`` records."""
        spark, self.batch_id = new.sparkSession, batch_id
        newest = stored(lambda: spark.read.schema("newest long").parquet(f"{out}/_newest/{batch_id - 1}"))
        before = None if newest is None else newest.first()[0]
        self.horizon = None if before is None else before - grace_ms * 1000
        self.new = new.filter(F.col("side") == "u").select("key", "ts", "offset", "user")
        latest, self.first = new.agg(F.max(F.unix_micros("ts")), F.min(F.when(F.col("side") == "u", F.unix_micros("ts")))).first()
        self.store = KeyedStore(spark, f"{out}/_users", "key")
        self.store.update(batch_id, self.new, self._merge)
        known = [t for t in (before, latest) if t is not None]
        spark.createDataFrame([(max(known, default=None),)], "newest long").coalesce(1).write.mode("overwrite").parquet(
            f"{out}/_newest/{batch_id}")

    def _merge(self, old: DataFrame | None, new: DataFrame) -> DataFrame:
        versions = (new if old is None else old.unionByName(new)).distinct()
        if self.horizon is None:
            return versions
        at = F.struct("ts", "offset")
        start = versions.filter(F.col("ts") <= _time(self.horizon)).groupBy("key").agg(F.max(at).alias("start"))
        return (versions.join(start, "key", "left").filter(F.col("start").isNull() | (at >= F.col("start")))
                .select(*versions.columns))

    def split_late(self, rows: DataFrame, time: str) -> tuple[DataFrame, DataFrame | None]:
        """The rows whose user can be told, and those that come too late for it, if any can be."""
        if self.horizon is None:
            return rows, None
        late = F.col(time) < _time(self.horizon)
        return rows.filter(~late), rows.filter(late)

    def outdated(self, rows: DataFrame, key: str, time: str) -> DataFrame:
        """Earlier rows whose user may be another one now, because a version from before their time came late."""
        if self.first is None:
            return rows.filter(F.lit(False))
        # A plain bound on the time lets the scan skip older files.
        recent = rows.filter(F.col(time) >= _time(max(self.first, self.horizon or self.first)))
        since = self.new.groupBy("key").agg(F.min("ts").alias("since"))
        return recent.join(since, (F.col(key) == since.key) & (F.col(time) >= since.since), "left_semi")

    def join(self, rows: DataFrame, key: str, time: str) -> DataFrame:
        """Add ``u``, the user's version as it stood at the row's time, among all that have arrived."""
        found = self.store.lookup(self.batch_id, rows.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()))
        versions = (self.new if found is None else found).select(
            F.col("key").alias(key), F.col("ts").alias("timestamp"), "offset", F.col("user").alias("value"))
        return asof_join(rows, versions.join(rows.select(key).distinct(), key, "left_semi"), key, time, out="u")


def _write_late(late: DataFrame | None, batch_id: int, out: str) -> None:
    if late is not None:
        runner.batch_writer(f"{out}/_late")(late, batch_id)


def window_join_outer_stream(appliance: DataFrame, electronic: DataFrame, checkpoint: str, out: str,
                             within_ms: int = WITHIN_MS, available_now: bool = True):
    """Pair orders within the window over live streams, and keep the orders without a partner.

    No partner comes too late, since arrived orders are stored beside the
    output. A batch writes its new pairs, and its orders that have no partner
    so far; ``joined_orders`` drops the latter once a partner has come.
    """
    arriving = _tagged(appliance_side(appliance).drop("appliance_id"), "a").unionByName(
        _tagged(electronic_side(electronic), "e"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new, old = _store(batch, batch_id, out)
        runner.batch_writer(out)(_new_pairs(new, _near(new, old, within_ms), within_ms, "outer"), batch_id)

    return runner.run(arriving, checkpoint, foreach_batch=handle, available_now=available_now)


def joined_orders(spark: SparkSession, out: str, how: str = "outer") -> DataFrame:
    """The current result of ``window_join_outer_stream``; ``how="left"`` leaves out lone electronic orders."""
    rows = runner.read_batches(spark, out)
    paired = F.col("a_offset").isNotNull() & F.col("e_offset").isNotNull()
    parts = [rows.filter(paired)]
    for side in ("a", "e") if how == "outer" else ("a",):
        record = [f"{side}_partition", f"{side}_offset"]
        lone = rows.filter(~paired & F.col(f"{side}_offset").isNotNull())
        # Within its own batch a lone order has no partner, so only pairs across batches can have taken it.
        taken = rows.filter("across").select(*record).distinct()
        parts.append(lone.join(taken, record, "left_anti").select(*rows.columns))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(F.coalesce("a_key", "e_key").alias("user_key"), "a_partition", "a_offset", "appliance_order_id",
                         "e_partition", "e_offset", "electronic_order_id", F.greatest("a_ts", "e_ts").alias("time"))


def orders_with_user_asof_stream(orders: DataFrame, users: DataFrame, checkpoint: str, out: str,
                                 grace_ms: int = GRACE_MS, available_now: bool = True):
    """Each arriving order with the user's value at the order's time, continuously.

    Orders and versions may come in any order within the grace period: a
    version that comes after orders of its time writes those orders again.
    Orders that come later than that are written under ``_late`` instead,
    as their user's version may be gone. ``orders_with_user`` reads each order's latest row.
    """
    arriving = _tagged(appliance_side(orders), "a").unionByName(_users(users), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new, old = _store(batch, batch_id, out)
        versions = UserVersions(new, batch_id, out, grace_ms)
        rows, late = versions.split_late(_side(new, "a"), "a_ts")
        _write_late(late, batch_id, out)
        rows = rows.unionByName(versions.outdated(_side(old, "a"), "a_key", "a_ts"))
        found = versions.join(rows, "a_key", "a_ts")
        runner.batch_writer(out)(found.select(
            "a_partition", "a_offset", F.col("appliance_order_id").alias("order_id"), F.col("a_key").alias("user_key"),
            F.col("u.value.name").alias("user_name"), F.col("u.value.address").alias("user_address")), batch_id)

    return runner.run(arriving, checkpoint, foreach_batch=handle, available_now=available_now)


def _latest_rows(rows: DataFrame, *record: str) -> DataFrame:
    """Of the rows that batches wrote for one record, the latest."""
    columns = [c for c in rows.columns if c != "batch_id"]
    return (rows.groupBy(*record).agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in columns]))


def orders_with_user(spark: SparkSession, out: str) -> DataFrame:
    """The current result of ``orders_with_user_asof_stream``."""
    return _latest_rows(runner.read_batches(spark, out), "a_partition", "a_offset")


PAIR = ["a_partition", "a_offset", "e_partition", "e_offset"]
# The name in the version that ``UserVersions.join`` adds; an unknown or deleted user has an empty one.
USER_NAME = "coalesce(u.value.name, '') AS user_name"


def combined_orders_stream(appliance: DataFrame, electronic: DataFrame, users: DataFrame, checkpoint: str, out: str,
                           within_ms: int = WITHIN_MS, grace_ms: int = GRACE_MS, available_now: bool = True):
    """Pair orders within the window and add the user's name as of the pair's time, continuously.

    Records of all three topics may come in any order within the grace period;
    pairs that are completed later are written under ``_late``, as in
    ``orders_with_user_asof_stream``. Each order takes its user's name before the
    pairs are formed, and a pair takes it from its later order. Pairs whose user
    changes by a late version are written again under ``_renamed``. ``combined_orders`` reads the result.
    """
    arriving = (_tagged(appliance_side(appliance), "a")
                .unionByName(_tagged(electronic_side(electronic), "e"), allowMissingColumns=True)
                .unionByName(_users(users), allowMissingColumns=True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new, old = _store(batch, batch_id, out)
        versions = UserVersions(new, batch_id, out, grace_ms)
        near = _near(new, old, within_ms)
        orders = new.filter(F.col("side") != "u")
        orders = (orders if near is None else orders.unionByName(near)).filter(F.col("key").isNotNull()).drop("user")
        # The named orders are read by each of the joins below, so they are held for the length of the batch.
        named = versions.join(orders, "key", "ts").selectExpr(*orders.columns, USER_NAME).persist()
        try:
            fresh = F.col("batch_id") == batch_id
            pairs = _new_pairs(named.filter(fresh), None if near is None else named.filter(~fresh), within_ms, "inner").select(
                "electronic_order_id", "appliance_order_id", "appliance_id", F.greatest("a_ts", "e_ts").alias("time"),
                F.col("a_key").alias("user_key"), *PAIR,
                F.when(F.col("a_ts") >= F.col("e_ts"), F.col("a_name")).otherwise(F.col("e_name")).alias("user_name"))
            pairs, late = versions.split_late(pairs, "time")
            _write_late(late and late.drop("user_name"), batch_id, out)
            written = stored(lambda: runner.read_batches(batch.sparkSession, out))
            runner.batch_writer(out)(pairs, batch_id)
        finally:
            named.unpersist()
        if written is not None:
            earlier = written.filter(F.col("batch_id") < batch_id).drop("batch_id", "user_name")
            again = versions.outdated(earlier, "user_key", "time").persist()
            try:
                if not again.isEmpty():
                    runner.batch_writer(f"{out}/_renamed")(
                        versions.join(again, "user_key", "time").selectExpr(*again.columns, USER_NAME), batch_id)
            finally:
                again.unpersist()

    return runner.run(arriving, checkpoint, foreach_batch=handle, available_now=available_now)


def combined_orders(spark: SparkSession, out: str) -> DataFrame:
    """The current result of ``combined_orders_stream``."""
    rows = runner.read_batches(spark, out).drop("batch_id")
    renamed = stored(lambda: runner.read_batches(spark, f"{out}/_renamed"))
    if renamed is not None:
        renamed = _latest_rows(renamed, *PAIR)
        rows = rows.join(renamed.select(*PAIR), PAIR, "left_anti").unionByName(renamed)
    return rows.select("electronic_order_id", "appliance_order_id", "appliance_id", "user_name",
                       F.unix_millis("time").alias("time"), "user_key", *PAIR)


def user_last_order_stream(users: DataFrame, orders: DataFrame, checkpoint: str, out: str, available_now: bool = True):
    """Each user joined with their latest appliance order, kept up to date while both tables change.

    The state holds one row per key with the latest record of either table. A
    batch writes the rows of the keys it changed; ``user_last_orders`` reads
    the current table.
    """
    def changes(df: DataFrame, side: str, *values) -> DataFrame:
        return df.filter(F.col("key").isNotNull()).select(
            "key", F.lit(side).alias("side"), F.struct(*LOG_ORDER).alias("at"), F.col("value").isNotNull().alias("live"),
            *values)

    none = F.lit(None).cast("string")
    both = changes(users, "user", F.col("value.name").alias("user_name"), none.alias("last_order_id"),
                   none.alias("last_appliance_id")).unionByName(
        changes(orders, "order", none.alias("user_name"), F.col("value.order_id").alias("last_order_id"),
                F.col("value.appliance_id").alias("last_appliance_id")))

    def latest(side: str):
        row = F.struct("live", "user_name", "last_order_id", "last_appliance_id")
        return F.max_by(row, F.when(F.col("side") == side, F.col("at"))).alias(side)

    # A side without any record must not take a row of the other one.
    state = both.groupBy("key").agg(latest("user"), latest("order"), F.bool_or(F.col("side") == "user").alias("has_user"),
                                    F.bool_or(F.col("side") == "order").alias("has_order"))
    user_live, order_live = F.col("has_user") & F.col("user.live"), F.col("has_order") & F.col("order.live")
    rows = state.select("key", (user_live | order_live).alias("live"),
                        F.when(user_live, F.col("user.user_name")).alias("user_name"),
                        F.when(order_live, F.col("order.last_order_id")).alias("last_order_id"),
                        F.when(order_live, F.col("order.last_appliance_id")).alias("last_appliance_id"))
    return runner.run(rows, checkpoint, mode="update", foreach_batch=runner.batch_writer(out), available_now=available_now)


def user_last_orders(spark: SparkSession, out: str) -> DataFrame:
    """The current table from the output of ``user_last_order_stream``."""
    row = F.struct("live", "user_name", "last_order_id", "last_appliance_id")
    return (runner.read_batches(spark, out).groupBy("key").agg(F.max_by(row, "batch_id").alias("r"))
            .filter("r.live").select("key", "r.user_name", "r.last_order_id", "r.last_appliance_id"))


def run_window_join_outer_stream(spark: SparkSession, data_dir: str, within_ms: int = WITHIN_MS,
                                 how: str = "outer") -> DataFrame:
    base = new_run_dir(spark, "window-join-outer")
    window_join_outer_stream(runner.table_stream(spark, data_dir, "appliance_orders"),
                             runner.table_stream(spark, data_dir, "electronic_orders"),
                             f"{base}/checkpoint", f"{base}/out", within_ms)
    return joined_orders(spark, f"{base}/out", how)


def run_user_last_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "user-last-order")
    user_last_order_stream(runner.table_stream(spark, data_dir, "user_updates"),
                           runner.table_stream(spark, data_dir, "appliance_orders"), f"{base}/checkpoint", f"{base}/out")
    return user_last_orders(spark, f"{base}/out")


def run_orders_with_user_asof_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "asof")
    orders_with_user_asof_stream(runner.table_stream(spark, data_dir, "appliance_orders"),
                                 runner.table_stream(spark, data_dir, "user_updates"), f"{base}/checkpoint", f"{base}/out")
    return orders_with_user(spark, f"{base}/out")


def run_combined_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "combined")
    combined_orders_stream(*(runner.table_stream(spark, data_dir, t) for t in
                             ("appliance_orders", "electronic_orders", "user_updates")), f"{base}/checkpoint", f"{base}/out")
    return combined_orders(spark, f"{base}/out")
