"""Rules about products that shoppers add together.

Frequent sets of products come from Spark's FP-growth: baskets become prefix
trees, and each product's tree is projected from those paths that lead to it.
A large basket is cut into one path for each task and never into its pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import durable


def frequent_sets(lines: DataFrame, least: int) -> DataFrame:
    """(products, baskets): every set of products, in ascending order, that at least ``least`` baskets hold.

    ``lines`` has one row (session_id, product_id) for each product of a basket.
    """
    # A product that is rare by itself is in no frequent set, which keeps baskets short.
    common = lines.groupBy("product_id").agg(F.count("*").alias("_n")).filter(F.col("_n") >= least).select("product_id")
    baskets = lines.join(common, "product_id").groupBy("session_id").agg(F.collect_list("product_id").alias("items"))
    baskets = baskets.transform(durable)
    # The library counts from a share of the baskets; half a basket less leaves no doubt about rounding.
    share = min(1.0, (least - 0.5) / max(baskets.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    return found.select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets"))


def basket_rules(adds: DataFrame, min_support: Fraction, min_confidence: Fraction, least: int = 3) -> DataFrame:
    """(antecedent, consequent, baskets, confidence, lift): who adds the first products also adds the other one.

    ``adds`` holds (session_id, product_id) rows; a session's products are its
    basket. All of a rule's products are in at least ``least`` baskets and in
    ``min_support`` of all. Bounds are compared exactly.
    """
    lines = adds.select("session_id", "product_id").distinct().transform(durable)
    total = lines.select("session_id").distinct().count()
    sets = frequent_sets(lines, max(least, -(-total * min_support.numerator // min_support.denominator))).transform(durable)
    rules = sets.filter(F.size("products") > 1).select("products", "baskets", F.explode("products").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_except("products", F.array("consequent")))
    held = sets.select(F.col("products").alias("antecedent"), F.col("baskets").alias("_held"))
    alone = sets.filter(F.size("products") == 1).select(F.col("products")[0].alias("consequent"), F.col("baskets").alias("_alone"))
    sure = F.col("baskets") * min_confidence.denominator >= F.col("_held") * min_confidence.numerator
    confidence = F.col("baskets") / F.col("_held")
    return rules.join(held, "antecedent").join(alone, "consequent").filter(sure).select(
        "antecedent", "consequent", "baskets", confidence.alias("confidence"), (confidence / (F.col("_alone") / F.lit(total))).alias("lift")
    )
