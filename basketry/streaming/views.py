"""Which product views lead to an add, told while the shop log arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import whole_value
from basketry.operators.cart_events import decode_shop_requests
from basketry.operators.carts import product_ids, valid_adds
from basketry.session import new_run_folder
from basketry.sources import read_products
from basketry.streaming.jobs import FORGETFUL_BATCH_BYTES, run_until_caught_up, shop_stream

VIEWS_SCHEMA = "session_id long, seq long, ts timestamp, product_id long"
ADDS_SCHEMA = "seq long, add_seq long, quantity long"


def timely_requests(shop: DataFrame) -> DataFrame:
    """The requests that arrived within an hour.

    In a log stored as it arrives, re-deliveries included, such a request is
    at most two hours behind, so after three hours its state can go.
    """
    return shop.filter(F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 1 HOUR")).withWatermark("ts", "3 hours")


def product_views(shop: DataFrame, products: DataFrame) -> DataFrame:
    """(session_id, seq, ts, product_id): each request for the page of an existing product, once."""
    asked = shop.filter(F.col("query").getItem("page") == "product")
    views = asked.select("session_id", "seq", "ts", whole_value(F.col("query").getItem("id")).cast("long").alias("product_id"))
    return views.join(product_ids(products), "product_id", "left_semi").dropDuplicates(["seq", "ts"]).select("session_id", "seq", "ts", "product_id")


#: As long as the time around an add in which its views can lie, so that they are in two slots at most.
SLOT_SECONDS = 90 * 60


def slot(ts: F.Column) -> F.Column:
    return F.floor(F.unix_seconds(ts) / SLOT_SECONDS)


def adds_after_views(views: DataFrame, adds: DataFrame) -> DataFrame:
    """(seq, add_seq, quantity): each add within 30 minutes after a view of its product in its session.

    Both sides are streams. A later request of a session may carry a clock
    that is up to an hour behind. An add is looked up in the time slots that
    its views can lie in, so that a session that keeps asking for one product
    is not compared with its whole past.
    """
    earliest, latest = F.col("ts") - F.expr("INTERVAL 30 MINUTES"), F.col("ts") + F.expr("INTERVAL 1 HOUR")
    a = adds.select(
        F.col("session_id").alias("_session"), F.col("product_id").alias("_product"), F.expr("seq div 2").alias("add_seq"),
        F.col("ts").alias("_added"), "quantity", F.explode(F.array_distinct(F.array(slot(earliest), slot(latest)))).alias("_slot"),
    )
    same = (F.col("session_id") == F.col("_session")) & (F.col("product_id") == F.col("_product")) & (F.col("add_seq") > F.col("seq"))
    until = F.col("_added") <= F.col("ts") + F.expr("INTERVAL 30 MINUTES")
    since = F.col("_added") >= F.col("ts") - F.expr("INTERVAL 1 HOUR")
    return views.join(a, same & (slot(F.col("ts")) == F.col("_slot")) & until & since).select("seq", "add_seq", "quantity")


def stream_view_to_add(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Every product view with the first add that it led to, if any.

    One stream appends views, the other the adds that follow them. The answer
    at any time is their join, so a view counts as soon as it arrives.
    """
    run = run_folder or new_run_folder(spark, "stream-view-to-add")
    products = read_products(spark, root)

    def append(rows: DataFrame, name: str, schema: str) -> DataFrame:
        writer = rows.writeStream.format("parquet").option("path", f"{run}/{name}").outputMode("append")
        run_until_caught_up(writer, f"{run}/_checkpoint_{name}")
        return spark.read.schema(schema).parquet(f"{run}/{name}")

    def requests() -> DataFrame:
        return timely_requests(shop_stream(spark, root, FORGETFUL_BATCH_BYTES))

    def views() -> DataFrame:
        return product_views(requests(), products)

    adds = valid_adds(decode_shop_requests(requests()), products).dropDuplicates(["seq", "ts"])
    seen = append(views(), "views", VIEWS_SCHEMA)
    followed = append(adds_after_views(views(), adds), "adds", ADDS_SCHEMA)
    first = followed.groupBy("seq").agg(F.min(F.struct("add_seq", "quantity")).alias("_add"))
    return seen.join(first, "seq", "left").select(
        "session_id", "seq", "ts", "product_id", F.col("_add.add_seq").alias("add_seq"), F.col("_add.quantity").alias("quantity")
    )
