"""Cart jobs over a folder of store tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import carts as C
from basketry.operators.checkouts import abandoned_carts as _abandoned
from basketry.operators.checkouts import audit_checkouts as _audit
from basketry.operators.checkouts import daily_checkout_conversion as _daily
from basketry.operators.cart_events import EVENT_COLUMNS
from basketry.plans.store import Store
from basketry.sources import distinct_requests, read_version, write_version
from basketry.sources.ingest import routed_page
from basketry.sources.versions import committed_versions

# Snapshot cutoff used by the batch change jobs: carts before it are the
# previous version, events at or after it are the batch of changes.
CHANGES_CUTOFF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)

# The instant of the point-in-time cart report.
AS_OF_INSTANT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def decode_cart_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed cart events of both logs, written as the cart events table."""
    return Store(spark, root).cart_events().select(*EVENT_COLUMNS)


def replay_carts(spark: SparkSession, root: str) -> DataFrame:
    """Every session's final cart, written as the carts table."""
    return Store(spark, root).carts()


def session_cart_value(spark: SparkSession, root: str) -> DataFrame:
    """What each browsing session's final cart is worth at current prices."""
    s = Store(spark, root)
    return C.cart_values(s.shop_sessions(), s.carts(), s.products())


def cart_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """The cart badge of every browsing session: distinct products in its cart, 0 when empty."""
    s = Store(spark, root)
    return C.cart_item_counts(s.shop_sessions(), s.carts())


def priced_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """The cart page's lines: every final line with the product's current name, image, price and total."""
    s = Store(spark, root)
    return C.priced_cart_lines(s.carts(), s.products())


def stock_violations(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines holding more units than the product has in stock (the server never caps them)."""
    s = Store(spark, root)
    return C.stock_violations(s.carts(), s.products())


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order totals of non-empty carts with the demo discount and shipping."""
    s = Store(spark, root)
    return C.cart_totals(s.carts(), s.products(), s.cart_events().filter(F.col("op") == "checkout"))


def product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per product: accepted adds, units added, and final carts holding it with their units."""
    s = Store(spark, root)
    return C.product_demand(s.products(), s.cart_events(), s.carts())


def top_cart_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products with the most units in final carts, with their rank."""
    return C.top_cart_products(Store(spark, root).carts(), 20)


def carts_as_of(spark: SparkSession, root: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """Every session's cart as it stood at an instant, late-arriving events included."""
    s = Store(spark, root)
    return C.carts_as_of(s.cart_events(), s.products(), instant, s.seq_width)


def _snapshot_and_changes(s: Store, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    events = s.cart_events()
    before = events.filter(F.col("ts") < F.lit(cutoff))
    after = events.filter(F.col("ts") >= F.lit(cutoff))
    snapshot = s.publish("carts_snapshot", C.replay_carts(before, s.products(), s.seq_width))
    return snapshot, after


def add_to_carts(spark: SparkSession, root: str, cutoff: dt.datetime = CHANGES_CUTOFF) -> DataFrame:
    """Apply the accepted adds after the cutoff to the carts snapshot taken before it."""
    s = Store(spark, root)
    snapshot, after = _snapshot_and_changes(s, cutoff)
    return C.add_to_carts(snapshot, C.valid_adds(after, s.products()))


def remove_from_carts(spark: SparkSession, root: str, cutoff: dt.datetime = CHANGES_CUTOFF) -> DataFrame:
    """Apply the removes after the cutoff to the carts snapshot taken before it."""
    s = Store(spark, root)
    snapshot, after = _snapshot_and_changes(s, cutoff)
    return C.remove_from_carts(snapshot, after.filter(F.col("op") == "remove"))


def update_quantities(spark: SparkSession, root: str, cutoff: dt.datetime = CHANGES_CUTOFF) -> DataFrame:
    """Apply the positive quantity updates after the cutoff to existing lines of the snapshot."""
    s = Store(spark, root)
    snapshot, after = _snapshot_and_changes(s, cutoff)
    return C.update_quantities(snapshot, after.filter(F.col("op") == "set"))


def apply_cart_changes(
    spark: SparkSession, root: str, cutoff: dt.datetime = CHANGES_CUTOFF, tables: str | None = None
) -> DataFrame:
    """Merge the events after the cutoff into the previous carts version.

    Version 1 of the carts table holds the carts before the cutoff, version 2
    those after all events. With a folder ``tables`` the versions stay there:
    a version that is complete is read, not made again, so a run after a stop
    goes on where the last one ended, and one that finds version 1 decodes
    only the requests after the cutoff.
    """
    s = Store(spark, root)
    folder = f"{tables.rstrip('/')}/carts-{cutoff:%Y%m%dT%H%M%S}" if tables else s.table_dir("carts_versions")
    made = committed_versions(spark, folder)
    if 1 not in made:
        before = s.decode_events("events_before", F.col("ts") < F.lit(cutoff))
        write_version(C.replay_carts(before, s.products()), folder, 1)
    if 2 not in made:
        later = s.decode_events("events_after", F.col("ts") >= F.lit(cutoff))
        write_version(C.apply_cart_changes(read_version(spark, folder, 1), later, s.products()), folder, 2)
    return read_version(spark, folder, 2)


def audit_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every checkout: accepted when the session's cart held a line at that moment."""
    s = Store(spark, root)
    return _audit(s.cart_events(), s.products(), s.seq_width)


def daily_checkout_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: accepted and refused checkouts and sessions that got through."""
    s = Store(spark, root)
    return _daily(_audit(s.cart_events(), s.products(), s.seq_width))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions left with a filled cart and no accepted checkout after their last cart change."""
    s = Store(spark, root)
    values = C.cart_values(s.carts().select("session_id").distinct(), s.carts(), s.products())
    return _abandoned(values, s.cart_events(), _audit(s.cart_events(), s.products(), s.seq_width))


def checkout_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Score each session's chance of an accepted checkout from its behaviour."""
    from basketry.operators.propensity import checkout_propensity as _score, session_features

    s = Store(spark, root)
    events = s.cart_events()
    audited = _audit(events, s.products(), s.seq_width)
    labels = audited.groupBy("session_id").agg(F.max(F.col("accepted").cast("double")).alias("label"))
    product = F.col("query").getItem("id").alias("product")
    shop = distinct_requests(s.raw_shop_requests().select("session_id", "seq", "ts", routed_page().alias("page"), product))
    account = distinct_requests(s.raw_account_requests().select("session_id", "seq"))
    # An event's seq is twice that of its request.
    features = session_features(shop, account, events, C.valid_adds(events, s.products()), max(1, s.seq_width // 2))
    return s.publish("checkout_propensity", _score(features, labels))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far each browsing session got: listing, product, add, checkout, accepted."""
    from basketry.operators.checkouts import session_funnel as _funnel

    s = Store(spark, root)
    events = s.cart_events()
    return _funnel(s.raw_shop_requests(), C.valid_adds(events, s.products()), _audit(events, s.products(), s.seq_width))


def funnel_step_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from a session's first listing view to its first valid add and first accepted checkout."""
    from basketry.operators.checkouts import funnel_step_latency as _latency

    s = Store(spark, root)
    events = s.cart_events()
    audited = _audit(events, s.products(), s.seq_width)
    return _latency(s.raw_shop_requests(), C.valid_adds(events, s.products()), audited)


def cart_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Every cart line's presence intervals: opened, closed (and how), adds, sets, quantity."""
    from basketry.operators.cart_history import cart_line_history as _history

    s = Store(spark, root)
    return _history(s.cart_events(), s.products(), s.seq_width)
