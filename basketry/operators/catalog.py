"""The product listing: newest first, in pages of four.

Catalog order is ``date_added`` descending with null dates last, then ``id``
descending, so ties are broken the same way every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from basketry.functions import numeric_value, truncated, whole_value
from basketry.operators.scan import positions

PAGE_SIZE = 4


def catalog_order() -> list[Column]:
    return [F.col("date_added").desc_nulls_last(), F.col("id").desc()]


def recent_products(products: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` newest products with their rank (a top-k, no full sort)."""
    top = products.orderBy(*catalog_order()).limit(n)
    rank = F.row_number().over(Window.orderBy(*catalog_order())).cast(IntegerType())
    return top.select(rank.alias("rank"), "id", "name", "price", "date_added")


def catalog_page(products: DataFrame, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """One listing page: slots 1..size of page ``page``; past the end is empty."""
    if page < 1:
        raise ValueError(f"page must be 1 or more, got {page}")
    rows = products.orderBy(*catalog_order()).offset((page - 1) * size).limit(size)
    slot = F.row_number().over(Window.orderBy(*catalog_order())).cast(IntegerType())
    return rows.select(slot.alias("slot"), "id", "name", "img", "price")


def count_products(products: DataFrame) -> DataFrame:
    return products.agg(F.count("*").alias("total_products"))


def product_cards(products: DataFrame) -> DataFrame:
    """The listing projection; ``rrp`` only where it is set (> 0)."""
    return products.select("id", "name", "img", "price", F.when(F.col("rrp") > 0, F.col("rrp")).alias("rrp"))


def export_catalog_pages(products: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Page, slot and previous/next links for every product, in one job."""
    pos = positions(products.select("id", "date_added"), catalog_order())
    page = F.expr(f"(position - 1) div {size} + 1")
    return pos.select("id", page.alias("page"), "position", "total").select(
        "id",
        F.col("page").cast(LongType()),
        (F.col("position") - F.lit(size) * (F.col("page") - 1)).cast(IntegerType()).alias("slot"),
        (F.col("page") > 1).alias("has_prev"),
        (F.col("total") > F.col("page") * F.lit(size)).alias("has_next"),
    )


def requested_ids(requests: DataFrame) -> DataFrame:
    """Product-page requests, once each, with the raw ``requested`` id and its whole value ``_id``."""
    asked = requests.select("session_id", "seq", F.col("query").getItem("id").alias("requested"))
    return asked.dropDuplicates(["seq"]).withColumn("_id", whole_value("requested"))


def lookup_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve product-page requests (``query['id']``) to the product shown."""
    asked = requested_ids(requests)
    p = products.select(F.col("id"), "name", "price")
    return asked.join(p, F.col("_id") == F.col("id"), "left").select(
        "session_id", "seq", "requested", F.col("id").isNotNull().alias("found"), "id", "name", "price"
    )


def listing_page_number(query: str = "query") -> Column:
    """The page a listing request asks for: numeric ``p`` truncated, else 1."""
    p = F.col(query).getItem("p")
    return F.when(numeric_value(p).isNotNull(), truncated(p)).otherwise(F.lit(1))


def catalog_page_impressions(listing_requests: DataFrame, pages: DataFrame) -> DataFrame:
    """How often, and to how many sessions, each product was listed.

    Copies of a request count once. Requests become one row per page before
    they meet the products; each product is on one page.
    """
    asked = (
        listing_requests.select("seq", "session_id", listing_page_number().alias("page"))
        .filter(F.col("page") >= 1)
        .dropDuplicates(["seq"])
        .groupBy("page", "session_id")
        .agg(F.count("*").alias("_n"))
        .groupBy("page")
        .agg(F.sum("_n").alias("impressions"), F.count("*").alias("sessions"))
    )
    return pages.select("id", "page").join(asked, "page").select("id", "impressions", "sessions")


def product_view_to_cart(products: DataFrame, lookups: DataFrame, events: DataFrame) -> DataFrame:
    """Per product: detail views and valid adds, with distinct sessions.

    ``lookups`` are product-page requests with the requested id in ``_id``
    (see ``requested_ids``). Views and adds are aggregated per product before
    they meet the catalog, so a popular product is one row in the join.
    """
    per_session = lookups.filter(F.col("_id").isNotNull()).groupBy("_id", "session_id").agg(F.count("*").alias("_n"))
    views = per_session.groupBy(F.col("_id").alias("id")).agg(
        F.sum("_n").alias("views"), F.count("*").alias("view_sessions")
    )
    adds = (
        events.filter((F.col("op") == "add") & (F.col("quantity") > 0))
        .groupBy(F.col("product_id").alias("id"))
        .agg(
            F.count("*").alias("adds"),
            F.count_distinct("session_id").alias("add_sessions"),
            F.sum("quantity").alias("units_added"),
        )
    )
    zero = F.lit(0).cast(LongType())
    cols = ["views", "view_sessions", "adds", "add_sessions", "units_added"]
    joined = products.select("id").join(views, "id", "left").join(adds, "id", "left")
    return joined.select("id", *[F.coalesce(c, zero).cast(LongType()).alias(c) for c in cols])
