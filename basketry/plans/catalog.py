"""Catalog, feed and snapshot jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import catalog as K
from basketry.operators import feeds as FD
from basketry.operators.carts import cart_values
from basketry.operators.similar_items import group_similar_items
from basketry.plans.store import Store
from basketry.sources import check_unique_key, clean_account_requests, clean_shop_requests, read_table

# Listing page that the one-page job shows unless told otherwise.
LISTING_PAGE = 3


def load_products(spark: SparkSession, root: str) -> DataFrame:
    """Check the catalog key and publish the snapshot as a new catalog version."""
    s = Store(spark, root)
    products = s.products()
    check_unique_key(products, "id")
    return s.publish("products", products)


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """Check the account key and publish the snapshot as a new users version."""
    s = Store(spark, root)
    users = s.users()
    check_unique_key(users, "id")
    return s.publish("users", users)


def ingest_shop_requests(spark: SparkSession, root: str) -> DataFrame:
    """The shop log without re-delivered rows, with its routed page and UTC day, as a table."""
    s = Store(spark, root)
    return s.publish("shop_requests_clean", clean_shop_requests(s.raw_shop_requests()))


def ingest_account_requests(spark: SparkSession, root: str) -> DataFrame:
    """Clean account log of known ops; the others go once each to quarantine."""
    s = Store(spark, root)
    clean, quarantine = clean_account_requests(s.raw_account_requests())
    s.publish("account_requests_quarantine", quarantine)
    return s.publish("account_requests_clean", clean)


def recent_products(spark: SparkSession, root: str) -> DataFrame:
    """The home page's four newest products, ranked."""
    return K.recent_products(Store(spark, root).products(), 4)


def catalog_page(spark: SparkSession, root: str, page: int = LISTING_PAGE) -> DataFrame:
    """One page of the newest-first listing, as the listing page shows it."""
    return K.catalog_page(Store(spark, root).products(), page, K.PAGE_SIZE)


def count_products(spark: SparkSession, root: str) -> DataFrame:
    """The number of products the listing's page links are based on, in stock or not."""
    return K.count_products(Store(spark, root).products())


def product_cards(spark: SparkSession, root: str) -> DataFrame:
    """The listing projection of every product; the recommended price only where one is set."""
    return K.product_cards(Store(spark, root).products())


def _pages(s: Store) -> DataFrame:
    return s.publish("catalog_pages", K.export_catalog_pages(s.products()))


def export_catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every product's page, slot and links, written as the page table."""
    return _pages(Store(spark, root))


def _page_requests(s: Store, page: str) -> DataFrame:
    return s.raw_shop_requests().filter(F.col("query").getItem("page") == F.lit(page))


def lookup_products(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every product-page request to the product shown, or to not-found."""
    s = Store(spark, root)
    return K.lookup_products(_page_requests(s, "product"), s.products())


def catalog_page_impressions(spark: SparkSession, root: str) -> DataFrame:
    """How often, and to how many sessions, each product was shown on listing pages."""
    s = Store(spark, root)
    return K.catalog_page_impressions(_page_requests(s, "products"), _pages(s))


def product_view_to_cart(spark: SparkSession, root: str) -> DataFrame:
    """Per product: detail-page views against valid adds to cart, with distinct sessions."""
    s = Store(spark, root)
    return K.product_view_to_cart(s.products(), K.requested_ids(_page_requests(s, "product")), s.cart_events())


def _entries(s: Store) -> DataFrame:
    return FD.flatten_feed(s.catalog_feed())


def import_catalog_feed(spark: SparkSession, root: str) -> DataFrame:
    """Flattened feed entries, written as the entries table."""
    s = Store(spark, root)
    return s.publish("feed_entries", _entries(s))


def _merged_products(s: Store) -> DataFrame:
    return s.publish("products_merged", FD.merge_feed_prices(s.products(), FD.winning_entries(_entries(s))))


def merge_feed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Products refreshed from the newest feed entries, as a new products version."""
    return _merged_products(Store(spark, root))


def duplicate_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Catalog files whose entries exactly copy an earlier file, so imports can skip them."""
    return FD.duplicate_feeds(Store(spark, root).catalog_feed())


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog file: entries, blank titles, missing prices and images, unknown and repeated ids."""
    s = Store(spark, root)
    return FD.feed_quality_report(s.catalog_feed(), s.products())


def feed_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Products whose newest feed price differs from the catalog price, with the change."""
    s = Store(spark, root)
    return FD.feed_price_drift(s.products(), FD.winning_entries(_entries(s)))


def catalog_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Price range and average per normalised category over each product's newest entry."""
    return FD.catalog_price_by_category(FD.winning_entries(_entries(Store(spark, root))))


def cart_value_after_feed_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each session's cart value before and after the feed merge."""
    s = Store(spark, root)
    sessions, carts = s.shop_sessions(), s.carts()
    before = cart_values(sessions, carts, s.products())
    after = cart_values(sessions, carts, _merged_products(s)).select(
        "session_id", F.col("subtotal").alias("subtotal_after")
    )
    return before.join(after, "session_id").select(
        "session_id",
        "n_items",
        F.col("subtotal").alias("subtotal_before"),
        "subtotal_after",
        (F.col("subtotal_after") - F.col("subtotal")).cast("decimal(38,2)").alias("change"),
    )


def build_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a product's feed price stayed the same, written as the price history table."""
    s = Store(spark, root)
    return s.publish("price_history", FD.build_price_history(_entries(s)))


def resolve_similar_items(spark: SparkSession, root: str) -> DataFrame:
    """Groups of partner catalog entries that describe one item, despite misspelled titles and reworded descriptions."""
    return group_similar_items(read_table(spark, root, "partner_items"))
