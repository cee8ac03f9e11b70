import datetime as dt
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from basketry.operators.propensity import session_features
from basketry.plans import carts


def test_propensity_beats_chance_on_held_out_sessions(spark, sf001):
    scored = carts.checkout_propensity(spark, sf001)
    held = scored.filter("holdout")
    assert held.count() > 20 and held.select("label").distinct().count() == 2
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        held.selectExpr("score", "cast(label as double) as label")
    )
    assert auc > 0.7
    assert scored.count() == scored.select("session_id").distinct().count()


def test_features_end_at_the_first_checkout_in_whatever_chunk(spark):
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    shop = [(session, seq, start + dt.timedelta(minutes=seq), "product", str(seq % 7)) for session in (1, 2) for seq in range(session, 90, 2)]
    shop = spark.createDataFrame(shop, "session_id long, seq long, ts timestamp, page string, product string")
    account = spark.createDataFrame([(1, 15), (1, 95)], "session_id long, seq long")
    events = [(1, 2 * seq + 1, "checkout", None) for seq in (33, 71)] + [(1, 2 * seq + 1, "add", 5) for seq in (3, 31, 35, 77)]
    events = spark.createDataFrame(events, "session_id long, seq long, op string, product_id long")
    rows = {r.session_id: r for r in session_features(shop, account, events, events.filter("op = 'add'"), 10).collect()}
    found = {i: [round(math.expm1(r[c])) for c in ("requests", "distinct_products_viewed", "span_minutes", "adds", "valid_adds", "account_requests")] for i, r in rows.items()}
    assert found == {1: [16, 7, 30, 2, 2, 1], 2: [44, 7, 86, 0, 0, 0]}
