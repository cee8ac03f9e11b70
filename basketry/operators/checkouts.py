"""Checkout audit: was the cart non-empty when the order page was requested?

A checkout passes when the session's cart holds at least one line right
before it; checking out empties nothing, so repeated checkouts of one cart
all pass. The line count at each checkout is a running sum over the session
of +1 when a line appears and -1 when a remove deletes it, restarted at every
clear. All running values use the chunked scans of ``operators.scan``, so a
very long session is spread over many tasks.

* ``epoch``: the seq of the last clear at or before each event.
* within ``(session, epoch, product)``, the adds and removes form runs
  keyed by the last remove strictly before them; a run with an add creates
  the line at its first add and, if it holds a remove, deletes it there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketry.operators.carts import valid_adds
from basketry.operators.scan import chunk_width, running_aggregate
from basketry.session import durable

_NONE = -(2**63)


def audit_checkouts(events: DataFrame, products: DataFrame, width: int | None = None) -> DataFrame:
    """One row per checkout: session_id, seq, ts, n_items, accepted."""
    e = events.select("session_id", "seq", "ts", "op", "product_id", "quantity")
    adds = valid_adds(e, products).select("session_id", "seq", "ts", "op", "product_id")
    others = e.filter(
        (F.col("op").isin("clear", "checkout")) | ((F.col("op") == "remove") & F.col("product_id").isNotNull())
    ).select("session_id", "seq", "ts", "op", "product_id")
    # Each running scan reads its input twice (chunk totals and rows), so the
    # inputs are checkpointed: one pass each, and a short lineage to recover.
    timeline = adds.unionByName(others).withColumn("clear_seq", F.when(F.col("op") == "clear", F.col("seq")))
    timeline = timeline.transform(durable)
    if width is None:
        width = chunk_width(timeline, "seq")

    with_epoch = running_aggregate(timeline, ["session_id"], "seq", "clear_seq", "epoch", "max", True, width)
    with_epoch = with_epoch.withColumn("epoch", F.coalesce("epoch", F.lit(_NONE).cast(LongType()))).transform(durable)

    line_events = with_epoch.filter(F.col("op").isin("add", "remove")).withColumn(
        "remove_seq", F.when(F.col("op") == "remove", F.col("seq"))
    )
    with_run = running_aggregate(
        line_events, ["session_id", "epoch", "product_id"], "seq", "remove_seq", "run", "max", False, width
    ).withColumn("run", F.coalesce("run", F.lit(_NONE).cast(LongType())))
    runs = (
        with_run.groupBy("session_id", "epoch", "product_id", "run")
        .agg(
            F.min(F.when(F.col("op") == "add", F.col("seq"))).alias("created_at"),
            F.max(F.when(F.col("op") == "remove", F.col("seq"))).alias("deleted_at"),
        )
        .filter(F.col("created_at").isNotNull())
    )
    deltas = runs.select(
        "session_id",
        "epoch",
        F.explode(
            F.array(
                F.struct(F.col("created_at").alias("seq"), F.lit(1).alias("delta")),
                F.struct(F.col("deleted_at").alias("seq"), F.lit(-1).alias("delta")),
            )
        ).alias("d"),
    ).select("session_id", "epoch", "d.seq", "d.delta").filter(F.col("seq").isNotNull())

    checkouts = with_epoch.filter(F.col("op") == "checkout").select(
        "session_id", "epoch", "seq", F.lit(0).alias("delta"), "ts"
    )
    stream = deltas.withColumn("ts", F.lit(None).cast("timestamp")).unionByName(checkouts).transform(durable)
    counted = running_aggregate(stream, ["session_id", "epoch"], "seq", "delta", "n_items", "sum", True, width)
    return counted.filter(F.col("ts").isNotNull()).select(
        "session_id",
        "seq",
        "ts",
        F.col("n_items").cast(LongType()).alias("n_items"),
        (F.col("n_items") > 0).alias("accepted"),
    )


def daily_checkout_conversion(audited: DataFrame) -> DataFrame:
    """Per UTC day: accepted and refused checkouts, sessions that got through."""
    from basketry.functions import utc_date

    return (
        audited.withColumn("day", utc_date("ts"))
        .groupBy("day")
        .agg(
            F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
            F.count(F.when(~F.col("accepted"), 1)).alias("refused"),
            F.count_distinct(F.when(F.col("accepted"), F.col("session_id"))).alias("sessions_accepted"),
        )
    )


def abandoned_carts(values: DataFrame, events: DataFrame, audited: DataFrame) -> DataFrame:
    """Sessions left with a filled cart and no accepted checkout after their last change.

    ``values`` holds session_id, n_items and subtotal of the final carts.
    """
    last_change = (
        events.filter(F.col("op") != "checkout")
        .groupBy("session_id")
        .agg(F.max(F.struct("seq", "ts")).alias("last"))
        .select("session_id", F.col("last.seq").alias("changed_at"), F.col("last.ts").alias("last_change_ts"))
    )
    last_accept = audited.filter("accepted").groupBy("session_id").agg(F.max("seq").alias("accepted_at"))
    return (
        values.filter(F.col("n_items") > 0)
        .join(last_change, "session_id")
        .join(last_accept, "session_id", "left")
        .filter(F.col("accepted_at").isNull() | (F.col("accepted_at") < F.col("changed_at")))
        .select("session_id", "n_items", "subtotal", "last_change_ts")
    )


FUNNEL_STEPS = ("listing", "product", "valid_add", "checkout", "accepted")


def session_funnel(shop: DataFrame, valid_adds: DataFrame, audited: DataFrame) -> DataFrame:
    """Per browsing session: which funnel steps it reached, and the furthest.

    Steps, in order: a listing page, a product page, a valid add to cart, a
    checkout attempt, an accepted checkout. ``furthest`` names the last step
    reached in that order (``none`` when no step was reached).
    """
    page = F.coalesce(F.col("query").getItem("page"), F.lit("home"))
    browsing = shop.groupBy("session_id").agg(
        F.max((page == "products").cast("int")).alias("listing"),
        F.max((page == "product").cast("int")).alias("product"),
    )
    added = valid_adds.groupBy("session_id").agg(F.lit(1).alias("valid_add"))
    tried = audited.groupBy("session_id").agg(
        F.lit(1).alias("checkout"), F.max(F.col("accepted").cast("int")).alias("accepted")
    )
    joined = browsing.join(added, "session_id", "left").join(tried, "session_id", "left")
    flags = [F.coalesce(F.col(s), F.lit(0)).cast("boolean").alias(s) for s in FUNNEL_STEPS]
    furthest = F.lit("none")
    for step in FUNNEL_STEPS:
        furthest = F.when(F.col(step), F.lit(step)).otherwise(furthest)
    return joined.select("session_id", *flags).withColumn("furthest", furthest)


def funnel_step_latency(shop: DataFrame, valid_adds: DataFrame, audited: DataFrame) -> DataFrame:
    """Per session with a listing view: seconds from its first listing view to
    its first valid add and to its first accepted checkout (null when the step
    never came, or came before the first listing view)."""
    from basketry.functions.time import seconds_between

    listed = (
        shop.filter(F.col("query").getItem("page") == "products")
        .groupBy("session_id")
        .agg(F.min("ts").alias("first_listing_ts"))
    )
    added = valid_adds.groupBy("session_id").agg(F.min("ts").alias("first_add_ts"))
    accepted = audited.filter("accepted").groupBy("session_id").agg(F.min("ts").alias("first_accepted_ts"))
    joined = listed.join(added, "session_id", "left").join(accepted, "session_id", "left")

    def after_listing(ts: str) -> F.Column:
        return F.when(F.col(ts) >= F.col("first_listing_ts"), seconds_between("first_listing_ts", ts))

    return joined.select(
        "session_id",
        "first_listing_ts",
        after_listing("first_add_ts").alias("seconds_to_add"),
        after_listing("first_accepted_ts").alias("seconds_to_checkout"),
    )
