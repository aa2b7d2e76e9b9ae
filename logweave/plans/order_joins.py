"""Order topics joined with each other and with the user table.

Appliance and electronic orders are keyed by user id. Pairs are formed on the
record key and record timestamp only; the payload's ``user_id`` and ``time``
are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import joins as J
from logweave.operators.aggregates import running_aggregate, time_bucket
from logweave.operators.tables import table_latest
from logweave.sources.topics import read_table

WITHIN_MS = 30 * 60 * 1000


def appliance_side(orders: DataFrame, *more: str) -> DataFrame:
    """Appliance records with a value, under ``a_`` names, with the columns ``more``."""
    return orders.filter(F.col("value").isNotNull()).select(
        F.col("key").alias("a_key"), F.col("timestamp").alias("a_ts"),
        F.col("partition").alias("a_partition"), F.col("offset").alias("a_offset"),
        F.col("value.order_id").alias("appliance_order_id"),
        F.col("value.appliance_id").alias("appliance_id"), *[F.col(c).alias(f"a_{c}") for c in more])


def electronic_side(orders: DataFrame, *more: str) -> DataFrame:
    """Electronic records with a value, under ``e_`` names, with the columns ``more``."""
    return orders.filter(F.col("value").isNotNull()).select(
        F.col("key").alias("e_key"), F.col("timestamp").alias("e_ts"),
        F.col("partition").alias("e_partition"), F.col("offset").alias("e_offset"),
        F.col("value.order_id").alias("electronic_order_id"), *[F.col(c).alias(f"e_{c}") for c in more])


def pair_orders(appliance: DataFrame, electronic: DataFrame, within_ms: int = WITHIN_MS,
                how: str = "inner") -> DataFrame:
    """Window join of appliance to electronic orders on the user key."""
    a, e = appliance_side(appliance), electronic_side(electronic)
    joined = J.window_join(a, e, "a_key", "e_key", "a_ts", "e_ts", within_ms, how)
    return joined.select(
        F.coalesce("a_key", "e_key").alias("user_key"), "a_partition", "a_offset", "appliance_order_id",
        "e_partition", "e_offset", "electronic_order_id",
        F.greatest("a_ts", "e_ts").alias("time"), "appliance_id")


def _pairs(spark, data_dir, how, within_ms):
    pairs = pair_orders(read_table(spark, data_dir, "appliance_orders"),
                        read_table(spark, data_dir, "electronic_orders"), within_ms, how)
    return pairs.drop("appliance_id")


def run_window_join_inner(spark, data_dir, within_ms: int = WITHIN_MS):
    return _pairs(spark, data_dir, "inner", within_ms)


def run_window_join_left(spark, data_dir, within_ms: int = WITHIN_MS):
    return _pairs(spark, data_dir, "left", within_ms)


def run_window_join_outer(spark, data_dir, within_ms: int = WITHIN_MS):
    return _pairs(spark, data_dir, "outer", within_ms)


def orders_with_user(orders: DataFrame, users: DataFrame, how: str = "left") -> DataFrame:
    """Each appliance order with the user's value as it stood at the order's time."""
    ev = orders.filter(F.col("value").isNotNull())
    if how == "inner":
        ev = ev.filter(F.col("key").isNotNull())
    ev = ev.select(F.col("partition").alias("a_partition"), F.col("offset").alias("a_offset"),
                   F.col("value.order_id").alias("order_id"), F.col("key").alias("user_key"),
                   F.col("timestamp").alias("a_ts"))
    joined = J.asof_join(ev, users, "user_key", "a_ts", version_ts="timestamp", version_order="offset",
                         version_value="value", out="u", how=how)
    return joined.select("a_partition", "a_offset", "order_id", "user_key",
                         F.col("u.value.name").alias("user_name"),
                         F.col("u.value.address").alias("user_address"))


def run_orders_with_user_asof(spark, data_dir):
    return orders_with_user(read_table(spark, data_dir, "appliance_orders"),
                            _user_versions(spark, data_dir), "left")


def run_orders_with_user_asof_inner(spark, data_dir):
    return orders_with_user(read_table(spark, data_dir, "appliance_orders"),
                            _user_versions(spark, data_dir), "inner")


def _user_versions(spark, data_dir):
    return read_table(spark, data_dir, "user_updates").withColumnRenamed("key", "user_key")


def combined_orders(appliance: DataFrame, electronic: DataFrame, users: DataFrame,
                    within_ms: int = WITHIN_MS) -> DataFrame:
    """Pair orders within the window, then add the user's name as of the pair's time.

    The pair's time is the later of the two timestamps; a missing or deleted
    user gives the name's default, the empty string. Each order takes its
    user's name before the pairs are formed, and a pair takes it from its later
    order, so the join of the two topics runs once and on its final rows.
    """
    def named(side: DataFrame, p: str) -> DataFrame:
        versions = users.withColumnRenamed("user_key", f"{p}_key")
        joined = J.asof_join(side.filter(F.col(f"{p}_key").isNotNull()), versions, f"{p}_key", f"{p}_ts", out="u")
        return joined.select(*side.columns, F.coalesce("u.value.name", F.lit("")).alias(f"{p}_name"))

    pairs = J.window_join(named(appliance_side(appliance), "a"), named(electronic_side(electronic), "e"),
                          "a_key", "e_key", "a_ts", "e_ts", within_ms)
    return pairs.select(
        "electronic_order_id", "appliance_order_id", "appliance_id",
        F.when(F.col("a_ts") >= F.col("e_ts"), F.col("a_name")).otherwise(F.col("e_name")).alias("user_name"),
        F.unix_millis(F.greatest("a_ts", "e_ts")).alias("time"), F.col("a_key").alias("user_key"),
        "a_partition", "a_offset", "e_partition", "e_offset")


def run_combined_orders(spark, data_dir):
    return combined_orders(read_table(spark, data_dir, "appliance_orders"),
                           read_table(spark, data_dir, "electronic_orders"),
                           _user_versions(spark, data_dir))


def global_user_lookup(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders enriched with the user's current name, ignoring time (left lookup)."""
    table = table_latest(users.select("key", "partition", "offset", "timestamp", "value")).select(
        F.col("key").alias("t_key"), F.col("value.name").alias("user_name"))
    ev = orders.filter(F.col("value").isNotNull()).select(
        F.col("partition").alias("a_partition"), F.col("offset").alias("a_offset"),
        F.col("value.order_id").alias("order_id"), F.col("key").alias("user_key"))
    return J.lookup_join(ev, table, F.col("user_key"), "t_key", "left").select(
        "a_partition", "a_offset", "order_id", "user_key", "user_name")


def run_global_user_lookup(spark, data_dir):
    return global_user_lookup(read_table(spark, data_dir, "appliance_orders"),
                              read_table(spark, data_dir, "user_updates"))


def user_last_order_table(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Full outer join of the user table and the table of each user's latest order."""
    u = table_latest(users.select("key", "partition", "offset", "timestamp", "value")).select(
        "key", F.col("value.name").alias("user_name"))
    o = table_latest(orders.select("key", "partition", "offset", "timestamp", "value")).select(
        "key", F.col("value.order_id").alias("last_order_id"),
        F.col("value.appliance_id").alias("last_appliance_id"))
    return J.table_table_join(u, o, "key", "outer").select("key", "user_name", "last_order_id",
                                                           "last_appliance_id")


def run_user_last_order_table(spark, data_dir):
    return user_last_order_table(read_table(spark, data_dir, "user_updates"),
                                 read_table(spark, data_dir, "appliance_orders"))


def dedupe_resent(appliance: DataFrame, electronic: DataFrame) -> DataFrame:
    """One row per (source, order id): the first delivery and how many there were."""
    def side(df, source):
        return df.filter(F.col("value").isNotNull()).select(
            F.lit(source).alias("source"), F.col("value.order_id").alias("order_id"),
            "partition", "offset", "timestamp", "key", F.col("value.user_id").alias("user_id"))
    both = side(appliance, "appliance").unionByName(side(electronic, "electronic"))
    first = F.min_by(F.struct("partition", "offset", "timestamp", "key", "user_id"),
                     F.struct("timestamp", "partition", "offset"))
    return (both.groupBy("source", "order_id")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
            .select("source", "order_id", "f.partition", "f.offset", "f.timestamp", "f.key", "f.user_id",
                    "deliveries"))


def run_dedupe_resent_orders(spark, data_dir):
    return dedupe_resent(read_table(spark, data_dir, "appliance_orders"),
                         read_table(spark, data_dir, "electronic_orders"))


def late_join_pairs(appliance: DataFrame, electronic: DataFrame, appliance_arrivals: DataFrame,
                    electronic_arrivals: DataFrame, within_ms: int = WITHIN_MS, grace_ms: int = 0) -> DataFrame:
    """Pairs that a windowed join would lose because one order came after the window had closed.

    A window closes when both topics have moved past it, so progress at a
    moment is the lesser of the two topics' latest timestamps among the orders
    that had arrived before it. ``grace_needed_ms`` says how much longer the
    join would have had to wait for the pair. Orders without an arrival time
    are left out.
    """
    id_ = ["partition", "offset"]
    a, e = (orders.join(arrivals.dropDuplicates(id_), id_)
            for orders, arrivals in ((appliance, appliance_arrivals), (electronic, electronic_arrivals)))

    def latest(df: DataFrame, seen: str, other: str) -> DataFrame:
        return df.select("arrived_at", F.col("timestamp").alias(seen), F.lit(None).cast("timestamp").alias(other))

    # One row per moment, then each topic's latest timestamp over all earlier moments.
    moments = (latest(a, "a_seen", "e_seen").unionByName(latest(e, "e_seen", "a_seen")).groupBy("arrived_at")
               .agg(F.max("a_seen").alias("a_seen"), F.max("e_seen").alias("e_seen"))
               .select(F.unix_micros("arrived_at").alias("_at"), "a_seen", "e_seen"))
    arrived = appliance_arrivals.select("arrived_at").union(electronic_arrivals.select("arrived_at"))
    span = time_bucket(moments, "_at", sample=arrived.select(F.unix_micros("arrived_at").alias("_at")))
    moments = moments.withColumn("span", F.coalesce(span, F.lit(0)))
    # No moment stands twice. Looking for repeats by every column lets both passes share one shuffle of the moments.
    for side in ("a", "e"):
        moments = running_aggregate(moments, [], ["_at", "a_seen", "e_seen"], "span", F.col(f"{side}_seen"), "max", f"{side}_time",
                                    inclusive=False, drop_repeats=True)
    progress = moments.dropna(subset=["a_time", "e_time"]).select(
        F.timestamp_micros("_at").alias("arrived_at"), F.least("a_time", "e_time").alias("progress"))

    # A partner is at most the window's width older, so only an order that came when progress was past its own time can be late.
    def behind(orders: DataFrame) -> DataFrame:
        ahead = F.unix_micros("progress") - F.unix_micros("timestamp")
        return orders.join(progress, "arrived_at").filter(ahead > grace_ms * 1000)

    live = F.col("key").isNotNull() & F.col("value").isNotNull()
    sides = {"a": (appliance_side, a.filter(live)), "e": (electronic_side, e.filter(live))}

    def completed_by(last: str, other: str, in_turn: Column, late_side: str) -> DataFrame:
        """Late pairs whose order of the side ``last`` came last."""
        (late, late_orders), (partner, partners) = sides[last], sides[other]
        pairs = J.window_join(partner(partners, "arrived_at"), late(behind(late_orders), "arrived_at", "progress"),
                              f"{other}_key", f"{last}_key", f"{other}_ts", f"{last}_ts", within_ms)
        needed = F.unix_micros(f"{last}_progress") - F.unix_micros(f"{other}_ts") - F.lit(within_ms * 1000)
        return pairs.filter(in_turn & (needed > grace_ms * 1000)).select(
            F.col("a_key").alias("user_key"), "a_partition", "a_offset", "e_partition", "e_offset",
            F.lit(late_side).alias("late_side"), F.ceil(needed / 1000).cast("long").alias("grace_needed_ms"))

    a_last = F.col("a_arrived_at") > F.col("e_arrived_at")
    return completed_by("a", "e", a_last, "appliance").union(completed_by("e", "a", ~a_last, "electronic"))


def run_late_join_pairs(spark, data_dir, within_ms: int = WITHIN_MS, grace_ms: int = 0):
    tables = ("appliance_orders", "electronic_orders", "appliance_arrivals", "electronic_arrivals")
    return late_join_pairs(*(read_table(spark, data_dir, t) for t in tables), within_ms, grace_ms)
