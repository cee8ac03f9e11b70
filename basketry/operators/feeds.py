"""Catalog feed files: flatten, pick the newest entry per product, merge, audit.

A feed row is one fetched file holding an array of product entries. The
winning entry of a product comes from the latest ``fetched_at``, then the
larger ``feed_id``, then the later position in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from basketry.functions import utc_date
from basketry.session import durable

_BLANK = r"^\s*$"


def flatten_feed(feed: DataFrame) -> DataFrame:
    """One row per entry: file columns, 1-based position, entry columns."""
    return feed.select("feed_id", "source", "fetched_at", F.posexplode("products").alias("pos", "entry")).select(
        "feed_id",
        "source",
        "fetched_at",
        (F.col("pos") + 1).cast(IntegerType()).alias("position"),
        "entry.id",
        "entry.title",
        "entry.image",
        "entry.price",
        "entry.category",
    )


def flatten_catalog_files(files: DataFrame) -> DataFrame:
    """One row per entry of catalog files read by ``read_catalog_json``.

    Keeps the file's ``source`` and the entry's 1-based ``position``; files
    with an empty or missing array give no rows.
    """
    return files.select("source", F.posexplode("products").alias("pos", "entry")).select(
        "source",
        (F.col("pos") + 1).cast(IntegerType()).alias("position"),
        "entry.id",
        "entry.title",
        "entry.image",
        "entry.price",
        "entry.category",
    )


def winning_entries(entries: DataFrame) -> DataFrame:
    """The newest entry of every non-null product id, with its ``feed_id``."""
    newest = F.max(
        F.struct("fetched_at", "feed_id", "position", "title", "image", "price", "category")
    ).alias("w")
    return (
        entries.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(newest)
        .select("id", "w.feed_id", "w.title", "w.image", "w.price", "w.category")
    )


def merge_feed_prices(products: DataFrame, winners: DataFrame) -> DataFrame:
    """Products updated from their winning entries; idempotent.

    Price comes from a non-null entry price, name from a title that is not
    blank, image from a non-null image. Entries of unknown ids are ignored.
    """
    w = winners.select(
        "id",
        F.col("title").alias("_title"),
        F.col("image").alias("_image"),
        F.col("price").alias("_price"),
    )
    title_usable = F.col("_title").isNotNull() & ~F.col("_title").rlike(_BLANK)
    return products.join(w, "id", "left").select(
        "id",
        F.when(title_usable, F.col("_title")).otherwise(F.col("name")).alias("name"),
        "description",
        F.coalesce("_price", "price").alias("price"),
        "rrp",
        "stock",
        F.coalesce("_image", "img").alias("img"),
        "date_added",
    )


def duplicate_feeds(feed: DataFrame) -> DataFrame:
    """Files whose entry array equals that of an earlier file.

    Content is compared through the SHA-256 digest of its JSON text (nulls included); the
    original is the first file by ``fetched_at``, then ``feed_id``.
    """
    keyed = feed.select("feed_id", "source", "fetched_at", F.sha2(F.to_json("products"), 256).alias("_content"))
    firsts = keyed.groupBy("_content").agg(F.min(F.struct("fetched_at", "feed_id")).alias("_first"))
    return (
        keyed.join(firsts, "_content")
        .filter(F.col("feed_id") != F.col("_first.feed_id"))
        .select("feed_id", "source", F.col("_first.feed_id").alias("original_feed_id"))
    )


def feed_quality_report(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Data-quality counts per file: entries, blanks, nulls, unknown and repeated ids."""
    entries = F.coalesce(F.col("products"), F.array())
    ids = F.filter(F.transform(entries, lambda e: e["id"]), lambda i: i.isNotNull())

    def count_where(pred):
        return F.size(F.filter(entries, pred)).cast(LongType())

    per_file = feed.select(
        "feed_id",
        F.size(entries).cast(LongType()).alias("n_entries"),
        count_where(lambda e: e["title"].isNull() | e["title"].rlike(_BLANK)).alias("empty_titles"),
        count_where(lambda e: e["price"].isNull()).alias("null_prices"),
        count_where(lambda e: e["image"].isNull()).alias("null_images"),
        count_where(lambda e: e["id"].isNull()).alias("_null_ids"),
        (F.size(ids) - F.size(F.array_distinct(ids))).cast(LongType()).alias("repeated_ids"),
    )
    known = products.select(F.col("id").alias("_pid"))
    unknown = (
        feed.select("feed_id", F.explode(F.coalesce(F.col("products"), F.array())).alias("e"))
        .select("feed_id", F.col("e.id").alias("_pid"))
        .filter(F.col("_pid").isNotNull())
        .join(known, "_pid", "left_anti")
        .groupBy("feed_id")
        .agg(F.count("*").alias("_unknown"))
    )
    return per_file.join(unknown, "feed_id", "left").select(
        "feed_id",
        "n_entries",
        "empty_titles",
        "null_prices",
        "null_images",
        (F.col("_null_ids") + F.coalesce("_unknown", F.lit(0))).cast(LongType()).alias("unknown_ids"),
        "repeated_ids",
    )


def feed_price_drift(products: DataFrame, winners: DataFrame) -> DataFrame:
    """Products whose winning feed price differs from the catalog price."""
    w = winners.filter(F.col("price").isNotNull()).select("id", F.col("price").alias("feed_price"), "feed_id")
    return (
        products.select("id", F.col("price").alias("catalog_price"))
        .join(w, "id")
        .filter(F.col("feed_price") != F.col("catalog_price"))
        .select("id", "catalog_price", "feed_price", (F.col("feed_price") - F.col("catalog_price")).alias("change"), "feed_id")
    )


def plain_category() -> Column:
    """A category in lower case, without white space at its ends."""
    return F.lower(F.regexp_replace("category", r"^\s+|\s+$", "")).alias("category")


def catalog_price_by_category(winners: DataFrame) -> DataFrame:
    """Price range and average per normalised category of the winning entries."""
    return winners.groupBy(plain_category()).agg(
        F.count("*").alias("n_products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def build_price_history(entries: DataFrame) -> DataFrame:
    """One row per period in which a product's feed price stayed the same.

    Files apply by ``fetched_at``, then ``feed_id``; the last priced entry of a
    product in a file counts. Neighbours are looked up within a day, then
    across days, so a product in very many files is spread over many tasks.
    """
    priced = entries.filter(F.col("id").isNotNull() & F.col("price").isNotNull())
    files = priced.groupBy("id", "fetched_at", "feed_id").agg(F.max_by("price", "position").alias("price"))
    files = files.withColumn("_day", utc_date("fetched_at")).transform(durable)
    day, days = Window.partitionBy("id", "_day").orderBy("fetched_at", "feed_id"), Window.partitionBy("id").orderBy("_day")
    order = F.struct("fetched_at", "feed_id")

    last = files.groupBy("id", "_day").agg(F.max_by("price", order).alias("_last"))
    last = last.select("id", "_day", F.lag("_last").over(days).alias("_earlier"))
    before = F.coalesce(F.lag("price").over(day), F.col("_earlier"))
    periods = files.join(last, ["id", "_day"]).withColumn("_before", before)
    periods = periods.filter(F.col("_before").isNull() | (F.col("_before") != F.col("price"))).transform(durable)

    first = periods.groupBy("id", "_day").agg(F.min("fetched_at").alias("_first"))
    first = first.select("id", "_day", F.lead("_first").over(days).alias("_later"))
    until = F.coalesce(F.lead("fetched_at").over(day), F.col("_later"))
    return periods.join(first, ["id", "_day"]).select(
        "id", "price", "feed_id", F.col("fetched_at").alias("valid_from"), until.alias("valid_to")
    )
