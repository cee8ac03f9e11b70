from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.plans import carts
from basketry.plans.store import Store

from model import replay


def events_of(store, where=None):
    df = store.cart_events()
    if where is not None:
        df = df.filter(where)
    return [tuple(r) for r in df.select("session_id", "seq", "op", "product_id", "quantity").collect()]


@pytest.fixture(scope="module")
def setup(spark, odd):
    s = Store(spark, odd)
    ids = {r["id"] for r in s.products().select("id").collect()}
    cut = F.lit(carts.CHANGES_CUTOFF)
    before = events_of(s, F.col("ts") < cut)
    after = events_of(s, F.col("ts") >= cut)
    snapshot, _ = replay(before, ids)
    return s, ids, snapshot, after


def as_dict(df):
    return {(r["session_id"], r["product_id"]): r["quantity"] for r in df.collect()}


def test_add_to_carts(spark, odd, setup):
    _, ids, snapshot, after = setup
    expected = defaultdict(int, snapshot)
    for s, _, op, p, q in after:
        if op == "add" and p in ids and q is not None and q > 0:
            expected[(s, p)] += q
    assert as_dict(carts.add_to_carts(spark, odd)) == dict(expected)


def test_remove_from_carts(spark, odd, setup):
    _, _, snapshot, after = setup
    gone = {(s, p) for s, _, op, p, _ in after if op == "remove"}
    assert as_dict(carts.remove_from_carts(spark, odd)) == {k: v for k, v in snapshot.items() if k not in gone}


def test_update_quantities(spark, odd, setup):
    _, _, snapshot, after = setup
    latest = {}
    for s, seq, op, p, q in sorted(after, key=lambda e: e[1]):
        if op == "set" and q is not None and q > 0:
            latest[(s, p)] = q
    assert as_dict(carts.update_quantities(spark, odd)) == {k: latest.get(k, v) for k, v in snapshot.items()}


def test_carts_as_of_and_full_replay(spark, odd, setup):
    s, ids, _, _ = setup
    as_of, _ = replay(events_of(s, F.col("ts") < F.lit(carts.AS_OF_INSTANT)), ids)
    assert as_dict(carts.carts_as_of(spark, odd)) == as_of
    full, _ = replay(events_of(s), ids)
    assert as_dict(carts.apply_cart_changes(spark, odd)) == full


def test_demand_top_and_stock(spark, odd, setup):
    s, ids, _, _ = setup
    full, _ = replay(events_of(s), ids)
    stock = {r["id"]: r["stock"] for r in s.products().collect()}
    assert {(r["session_id"], r["product_id"]): r["excess"] for r in carts.stock_violations(spark, odd).collect()} == {
        k: q - stock[k[1]] for k, q in full.items() if q > stock[k[1]]
    }
    units = defaultdict(int)
    holders = defaultdict(int)
    for (_, p), q in full.items():
        units[p] += q
        holders[p] += 1
    top = sorted(units, key=lambda p: (-units[p], p))[:20]
    assert [(r["rank"], r["product_id"], r["units"], r["carts"]) for r in carts.top_cart_products(spark, odd).orderBy("rank").collect()] == [
        (i + 1, p, units[p], holders[p]) for i, p in enumerate(top)
    ]
    adds = defaultdict(lambda: [0, 0])
    for _, _, op, p, q in events_of(s):
        if op == "add" and q is not None and q > 0 and p is not None:
            adds[p][0] += 1
            adds[p][1] += q
    demand = {r["id"]: tuple(r)[1:] for r in carts.product_demand(spark, odd).collect()}
    assert demand == {p: (adds[p][0], adds[p][1], holders[p], units[p]) for p in ids}
