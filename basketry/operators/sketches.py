"""Approximate answers with bounded memory per task.

Distinct counts use HyperLogLog sketches, quantiles use Spark's percentile
sketch. Both merge: tasks sketch their own rows, and only sketches are
shuffled. The most added products are counted exactly, one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import utc_date
from basketry.operators.carts import product_ids

# Relative standard error of the daily distinct counts.
DISTINCT_RSD = 0.01

# A product's sketch has at most 2^14 registers (standard error 0.8%); it starts as a short list.
REACH_REGISTERS_LOG2 = 14


def daily_active_sessions(shop: DataFrame) -> DataFrame:
    return shop.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("session_id", DISTINCT_RSD).cast("double").alias("sessions_estimate")
    )


def product_reach(adds: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated distinct sessions per existing product among ``adds``.

    Adds become one sketch per product before they meet the catalog, so a
    popular product is one row in the join.
    """
    sketch = F.hll_sketch_agg("session_id", F.lit(REACH_REGISTERS_LOG2))
    reach = adds.groupBy("product_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("sessions_estimate"))
    return reach.join(product_ids(products), "product_id", "left_semi")


def top_added_products(adds: DataFrame, products: DataFrame, share: float = 0.01) -> DataFrame:
    """Existing products with at least ``share`` of all adds of existing products, with their number of adds."""
    counts = adds.groupBy("product_id").agg(F.count("*").alias("_n")).join(product_ids(products), "product_id", "left_semi")
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= F.lit(share) * total).select("product_id", F.col("_n").cast("double").alias("adds_estimate"))


def value_quantiles(values: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """One row per quantile ``q`` with an approximate value of ``column``."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    approx = values.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return approx.select(F.arrays_zip(qs.alias("q"), F.col("_v").alias(column)).alias("_z")).select(
        F.inline("_z")
    )
