"""Traffic, log-health and approximate jobs over a folder of store tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import sketches as SK
from basketry.operators import traffic as T
from basketry.operators.carts import cart_values, positive_adds
from basketry.operators.checkouts import audit_checkouts
from basketry.operators.paths import frequent_paths, session_trails
from basketry.plans.store import Store
from basketry.sources.ingest import routed_page


def session_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One activity line per session across both logs: counts, first and last times, cart events."""
    s = Store(spark, root)
    return T.session_activity(s.shop_requests(), s.account_requests(), s.cart_events())


def hourly_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Shop requests and distinct sessions per UTC hour and routed page."""
    return T.hourly_request_volume(Store(spark, root).raw_shop_requests())


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """How many rows each request log delivered more than once."""
    s = Store(spark, root)
    return T.duplicate_delivery(s.raw_shop_requests(), "shop_requests").unionByName(
        T.duplicate_delivery(s.raw_account_requests(), "account_requests")
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log and UTC day: requests, those logged more than an hour late, and the worst delay."""
    s = Store(spark, root)
    return T.late_arrivals(s.shop_requests(), "shop_requests").unionByName(
        T.late_arrivals(s.account_requests(), "account_requests")
    )


def rejected_add_summary(spark: SparkSession, root: str) -> DataFrame:
    """Add-to-cart submissions counted by outcome: accepted or the reason for rejection."""
    s = Store(spark, root)
    return T.add_outcomes(s.raw_shop_requests(), s.products())


def approx_daily_active_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct browsing sessions per UTC day (HyperLogLog++)."""
    return SK.daily_active_sessions(Store(spark, root).raw_shop_requests())


def approx_product_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sessions that validly added each product (HyperLogLog)."""
    s = Store(spark, root)
    return SK.product_reach(positive_adds(s.cart_events()), s.products())


def approx_top_added_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least one percent of valid adds, found with bounded memory."""
    s = Store(spark, root)
    return SK.top_added_products(positive_adds(s.cart_events()), s.products())


def approx_cart_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and upper quantiles of non-empty cart values."""
    s = Store(spark, root)
    values = cart_values(s.shop_sessions(), s.carts(), s.products()).filter(F.col("n_items") > 0)
    return SK.value_quantiles(values, "subtotal")


def _orders_and_pages(s: Store) -> tuple[DataFrame, DataFrame]:
    """(session_id, seq) of the requests that placed an order, and every request once with its page."""
    audited = audit_checkouts(s.cart_events(), s.products(), s.seq_width)
    requests = s.raw_shop_requests().select("session_id", "seq", "ts", routed_page().alias("page")).dropDuplicates(["seq"])
    return audited.filter("accepted").select("session_id", F.expr("seq div 2").alias("seq")), requests


def split_visits(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each session's visits, cut at long pauses, with landing and exit page and whether they led to an order."""
    s = Store(spark, root)
    ordered, requests = _orders_and_pages(s)
    return T.split_visits(requests, ordered, gap_minutes, s.seq_width)


def frequent_checkout_paths(spark: SparkSession, root: str, min_share: Fraction = Fraction(3, 10), least: int = 10) -> DataFrame:
    """Which sequences of pages shoppers commonly follow on the way to an order, and how many follow them without one."""
    s = Store(spark, root)
    ordered, requests = _orders_and_pages(s)
    return frequent_paths(session_trails(requests, ordered), min_share, least, s.seq_width)
