"""Traffic and log-health reports over the two request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketry.functions import hour_start, utc_date
from basketry.functions.time import seconds_between
from basketry.operators.scan import running_aggregate
from basketry.session import durable
from basketry.sources.ingest import routed_page

LATE_AFTER_SECONDS = 3600


def session_activity(shop: DataFrame, account: DataFrame, events: DataFrame) -> DataFrame:
    """One line per session over both (copy-free) logs and its cart events."""
    zero = F.lit(0).cast(LongType())

    def per_log(df: DataFrame, name: str) -> DataFrame:
        return df.select("session_id", "ts", F.lit(1).alias(name))

    both = per_log(shop, "_shop").unionByName(per_log(account, "_acct"), allowMissingColumns=True)
    activity = both.groupBy("session_id").agg(
        F.count("_shop").alias("shop_requests"),
        F.count("_acct").alias("account_requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    cart = events.groupBy("session_id").agg(F.count("*").alias("cart_events"))
    return activity.join(cart, "session_id", "left").select(
        "session_id", "shop_requests", "account_requests", "first_ts", "last_ts",
        F.coalesce("cart_events", zero).alias("cart_events"),
    )


def hourly_request_volume(shop: DataFrame) -> DataFrame:
    """Requests and distinct sessions per UTC hour and routed page.

    ``shop`` may hold copies of a request. They are dropped once the page is
    taken from the request, so that the maps of its fields are not shuffled.
    """
    requests = shop.select("seq", "session_id", "ts", routed_page().alias("page")).dropDuplicates(["seq"])
    return requests.groupBy(hour_start("ts").alias("hour"), "page").agg(
        F.count("*").alias("requests"), F.count_distinct("session_id").alias("sessions")
    )


def duplicate_delivery(log: DataFrame, name: str) -> DataFrame:
    """Rows, distinct seqs, extra rows and repeated seqs of one raw log."""
    per_seq = log.groupBy("seq").agg(F.count("*").alias("_n"))
    return per_seq.agg(
        F.sum("_n").cast(LongType()).alias("rows"),
        F.count("*").alias("distinct_seq"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_seqs"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0).cast(LongType())).alias("rows"),
        "distinct_seq",
        (F.coalesce("rows", F.lit(0).cast(LongType())) - F.col("distinct_seq")).alias("extra_rows"),
        "repeated_seqs",
    )


def late_arrivals(log: DataFrame, name: str) -> DataFrame:
    """Per UTC day of a copy-free log: requests, late ones and the worst delay."""
    delay = seconds_between("ts", "received_at")
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")
    return log.groupBy(utc_date("ts").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count(F.when(late, 1)).alias("late"),
        F.greatest(F.max(delay), F.lit(0)).cast(LongType()).alias("max_delay_seconds"),
    ).select(F.lit(name).alias("table_name"), "day", "requests", "late", "max_delay_seconds")


def add_outcomes(shop: DataFrame, products: DataFrame) -> DataFrame:
    """Why add-to-cart submissions fail, counted per outcome; copies of a request in ``shop`` count once."""
    from basketry.functions import is_numeric, numeric_value, truncated, whole_value

    f = F.col("form")
    has_both = F.map_contains_key(f, "product_id") & F.map_contains_key(f, "quantity")
    adds = shop.filter((F.col("query").getItem("page") == "cart") & has_both).select(
        "seq",
        "session_id",
        (is_numeric(f.getItem("product_id")) & is_numeric(f.getItem("quantity"))).alias("_numeric"),
        whole_value(f.getItem("product_id")).alias("_pid"),
        # A quantity too large for an integer still has a sign.
        F.coalesce(truncated(f.getItem("quantity")) > 0, numeric_value(f.getItem("quantity")) >= 1).alias("_positive"),
    ).dropDuplicates(["seq"])
    known = products.select(F.col("id").alias("_pid"), F.lit(True).alias("_known"))
    outcome = (
        F.when(~F.col("_numeric"), "not_numeric")
        .when(F.col("_known").isNull(), "unknown_product")
        .when(~F.coalesce("_positive", F.lit(False)), "non_positive")
        .otherwise("accepted")
    )
    return (
        adds.join(known, "_pid", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(F.count("*").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions"))
    )


def split_visits(requests: DataFrame, ordered: DataFrame, gap_minutes: int, width: int) -> DataFrame:
    """Visits of each session: its requests, cut where more than ``gap_minutes`` pass between two of them.

    ``requests`` holds (session_id, seq, ts, page) once each, ``ordered`` the
    ``seq`` of every request that placed an order.
    """
    rows = requests.join(ordered.select("seq", F.lit(True).alias("_ordered")), "seq", "left")
    rows = rows.withColumn("_at", F.struct("seq", "ts")).transform(durable)
    rows = running_aggregate(rows, ["session_id"], "seq", "_at", "_previous", "max", inclusive=False, width=width)
    pause = F.unix_micros("ts") - F.unix_micros("_previous.ts")
    starts = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("long")
    rows = rows.withColumn("_starts", starts).transform(durable)
    rows = running_aggregate(rows, ["session_id"], "seq", "_starts", "visit", "sum", width=width)
    first, last = F.min(F.struct("seq", "ts", "page")), F.max(F.struct("seq", "ts", "page"))
    return rows.groupBy("session_id", "visit").agg(
        first["ts"].alias("start_ts"),
        last["ts"].alias("end_ts"),
        F.count("*").alias("requests"),
        first["page"].alias("landing_page"),
        last["page"].alias("exit_page"),
        F.coalesce(F.max("_ordered"), F.lit(False)).alias("ordered"),
    )
