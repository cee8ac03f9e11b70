"""Products to offer next: those that most other sessions put in their carts.

A session with k products looks at the k + 4 most popular ones, so at least
four of them are new to it. The work grows with the number of cart lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.scan import positions
from basketry.session import durable


def hold_out_last(adds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(session_id, product_id) learned from, and the product each session with two or more added last."""
    lines = adds.groupBy("session_id", "product_id").agg(F.min("seq").alias("first")).transform(durable)
    last = lines.groupBy("session_id").agg(F.max_by("product_id", "first").alias("product_id"), F.count("*").alias("_n"))
    held = last.filter("_n > 1").select("session_id", "product_id").transform(durable)
    return lines.select("session_id", "product_id").join(held, ["session_id", "product_id"], "left_anti").transform(durable), held


def recommend_products(known: DataFrame, products: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` most popular products that each session of ``known`` (session_id, product_id) lacks, best first."""
    reach = known.groupBy("product_id").agg(F.count("*").cast("double").alias("score"))
    every = products.select(F.col("id").alias("product_id")).join(reach, "product_id", "left").fillna(0.0, ["score"])
    ranked = positions(every, [F.desc("score"), F.asc("product_id")]).drop("total")
    offers = known.groupBy("session_id").agg(F.count("*").alias("_n")).select(
        "session_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n") + n)).alias("position")
    )
    fresh = offers.join(ranked, "position").join(known, ["session_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("session_id").orderBy("position"))
    return fresh.withColumn("rank", rank).filter(F.col("rank") <= n).select("session_id", "rank", "product_id", "score")


def held_out_share(offers: DataFrame, held: DataFrame) -> DataFrame:
    """(held_out, found, share): how many of the held-out products were offered to their session."""
    found = held.join(offers.select("session_id", "product_id", F.lit(1).alias("_hit")), ["session_id", "product_id"], "left")
    return found.agg(F.count("*").alias("held_out"), F.count("_hit").alias("found")).withColumn(
        "share", F.try_divide("found", "held_out")
    )
