"""Mails to shoppers whose cart holds a product that has become cheaper."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.scan import running_aggregate
from basketry.session import durable


def add_price_then(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``feed_price``: the feed price of ``product_id`` at ``ts``, null before its first period.

    Rows and periods are put in one sequence per product, so that a product
    with very many of both is scanned in parts and never paired.
    """
    period = F.struct("valid_from", "feed_id", "price").alias("_period")
    starts = periods.select(F.col("id").alias("product_id"), F.unix_micros("valid_from").alias("_time"), period)
    both = rows.withColumns({"_time": F.unix_micros("ts"), "_row": F.lit(True)}).unionByName(starts, allowMissingColumns=True)
    priced = running_aggregate(both.transform(durable), ["product_id"], "_time", "_period", "_now", "max")
    return priced.filter("_row").select(*rows.columns, F.col("_now.price").alias("feed_price"))


def notify_price_drops(carts: DataFrame, adds: DataFrame, profiles: DataFrame, products: DataFrame, periods: DataFrame) -> DataFrame:
    """One mail per account and product that costs less than when the account last added it.

    ``carts`` are final cart lines, ``adds`` the valid adds, ``profiles`` the
    signed-in sessions and ``periods`` the price history of the feeds. Only
    the latest add among an account's carts that hold the product counts.
    Outside the history a product has its catalog price.
    """
    line = ["session_id", "product_id"]
    last = adds.groupBy(*line).agg(F.max(F.struct("seq", "ts")).alias("_add"))
    held = carts.select(*line).join(last, line).join(profiles.select("session_id", F.col("id").alias("user_id"), "email"), "session_id")
    latest = held.groupBy("user_id", "product_id").agg(F.max(F.struct("_add", "session_id", "email")).alias("_line"))
    latest = latest.select("user_id", "product_id", "_line.session_id", F.col("_line.email").alias("recipient"), F.col("_line._add.ts").alias("ts"))

    now = periods.groupBy(F.col("id").alias("product_id")).agg(F.max_by("price", F.struct("valid_from", "feed_id")).alias("_latest"))
    catalog = products.select(F.col("id").alias("product_id"), "name", F.col("price").alias("_listed")).join(now, "product_id", "left")
    catalog = catalog.select("product_id", "name", "_listed", F.coalesce("_latest", "_listed").alias("new_price"))
    priced = add_price_then(latest, periods).join(catalog, "product_id").withColumn("old_price", F.coalesce("feed_price", "_listed"))
    body = F.concat(F.lit("Good news: "), "name", F.lit(" in your cart now costs "), F.col("new_price").cast("string"), F.lit("."))
    return priced.filter(F.col("new_price") < F.col("old_price")).select(
        "user_id", "product_id", "session_id", "recipient", "old_price", "new_price", body.alias("body")
    )
