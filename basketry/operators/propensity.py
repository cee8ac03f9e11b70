"""Checkout propensity: how likely a session is to reach an accepted checkout.

Features describe a session's browsing and cart behaviour *before* its first
checkout attempt (all of it when it never tried), so the label cannot leak
into them. The label is whether the session had an accepted checkout. A
logistic regression is fitted with Spark ML on a deterministic hash split of
the sessions and scores every session; the held-out part measures accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpointed, durable

FEATURES = [
    "requests",
    "product_views",
    "listing_views",
    "cart_views",
    "adds",
    "valid_adds",
    "removes",
    "updates",
    "distinct_products_viewed",
    "distinct_products_added",
    "span_minutes",
    "account_requests",
]

HOLDOUT_PERCENT = 20


def session_features(shop: DataFrame, account: DataFrame, events: DataFrame, valid: DataFrame, width: int) -> DataFrame:
    """Per-session behaviour before the session's first checkout attempt.

    ``shop`` (session_id, seq, ts, page, product) and ``account``
    (session_id, seq) are the copy-free logs, ``events`` the cart events and
    ``valid`` the valid adds among them. Cart event seqs are mapped back to
    request seqs before comparing with the cut-off. Rows meet the cut-off by
    session and chunk of ``width`` seqs, so that a very long session is many
    tasks' work and a short one has a row or two.
    """
    shop, account = shop.transform(durable), account.transform(durable)
    last = shop.select("session_id", "seq").unionByName(account.select("session_id", "seq")).groupBy("session_id").agg(F.max("seq").alias("_last"))
    chunk = lambda c: F.expr(f"{c} div {int(width)}")
    first_try = (
        events.filter(F.col("op") == "checkout")
        .groupBy("session_id")
        .agg(F.min(F.expr("seq div 2")).alias("_cutoff"))
        .join(last, "session_id")
        .select("session_id", "_cutoff", F.explode(F.sequence(chunk("_cutoff"), chunk("_last"))).alias("_part"))
        .transform(durable)
    )

    def before(df: DataFrame) -> DataFrame:
        # Chunks before the one with the cut-off have no row to meet.
        return (
            df.withColumn("_part", chunk("seq"))
            .join(first_try, ["session_id", "_part"], "left")
            .filter(F.col("_cutoff").isNull() | (F.col("seq") < F.col("_cutoff")))
        )

    page = F.col("page")
    views = (
        before(shop)
        .groupBy("session_id", "_part")
        .agg(
            F.count("*").alias("requests"),
            F.count(F.when(page == "product", 1)).alias("product_views"),
            F.count(F.when(page == "products", 1)).alias("listing_views"),
            F.count(F.when(page == "cart", 1)).alias("cart_views"),
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
        )
        .groupBy("session_id")
        .agg(
            *[F.sum(c).alias(c) for c in ("requests", "product_views", "listing_views", "cart_views")],
            ((F.unix_micros(F.max("_last")) - F.unix_micros(F.min("_first"))) / F.lit(60_000_000)).alias("span_minutes"),
        )
    )
    viewed = (
        before(shop)
        .filter(page == "product")
        .groupBy("session_id", "product")
        .agg(F.lit(1).alias("_one"))
        .groupBy("session_id")
        .agg(F.count("*").alias("distinct_products_viewed"))
    )
    browsing = views.join(viewed, "session_id", "left")
    raw_seq = F.expr("seq div 2")
    cart = (
        before(events.select("session_id", raw_seq.alias("seq"), "op"))
        .groupBy("session_id", "_part")
        .agg(
            F.count(F.when(F.col("op") == "add", 1)).alias("adds"),
            F.count(F.when(F.col("op") == "remove", 1)).alias("removes"),
            F.count(F.when(F.col("op") == "set", 1)).alias("updates"),
        )
        .groupBy("session_id")
        .agg(*[F.sum(c).alias(c) for c in ("adds", "removes", "updates")])
    )
    good = (
        before(valid.select("session_id", raw_seq.alias("seq"), "product_id"))
        .groupBy("session_id", "product_id")
        .agg(F.count("*").alias("_n"))
        .groupBy("session_id")
        .agg(F.sum("_n").alias("valid_adds"), F.count("*").alias("distinct_products_added"))
    )
    acct = (
        before(account)
        .groupBy("session_id", "_part")
        .agg(F.count("*").alias("_n"))
        .groupBy("session_id")
        .agg(F.sum("_n").alias("account_requests"))
    )
    out = browsing
    for part in (cart, good, acct):
        out = out.join(part, "session_id", "left")
    # Counts are heavy-tailed (a crawler session has thousands of requests),
    # so the model sees log(1 + count).
    return out.select(
        "session_id", *[F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in FEATURES]
    )


def holdout_flag(key: str = "session_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < F.lit(HOLDOUT_PERCENT)


def checkout_propensity(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every session; ``labels`` holds (session_id, label 0/1)."""
    data = features.join(labels, "session_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    # Read to fit the model and again to score.
    data = data.withColumn("holdout", holdout_flag()).transform(checkpointed)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.filter(~F.col("holdout")))
    scored = model.transform(data)
    return scored.select(
        "session_id",
        vector_to_array("probability").getItem(1).alias("score"),
        F.col("label").cast("int").alias("label"),
        "holdout",
        *FEATURES,
    )
