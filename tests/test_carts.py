import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import carts as C
from basketry.operators.cart_events import decode_cart_requests
from basketry.operators.checkouts import audit_checkouts
from basketry.plans.store import Store
from basketry.sources import distinct_requests, read_account_requests, read_products, read_shop_requests

from model import decode_request, replay

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def model_events(spark, root):
    shop = distinct_requests(read_shop_requests(spark, root)).filter(F.col("query")["page"] == "cart")
    out = []
    for r in shop.select("session_id", "seq", "query", "form").collect():
        for op, seq, pid, qty in decode_request(r["seq"], r["query"], r["form"]):
            out.append((r["session_id"], seq, op, pid, qty))
    acct = distinct_requests(read_account_requests(spark, root)).filter(F.col("op") == "logout")
    for r in acct.select("session_id", "seq").collect():
        out.append((r["session_id"], 2 * r["seq"] + 1, "clear", None, None))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_replay_and_audit_match_sequential_model(spark, request, which):
    root = request.getfixturevalue(which)
    store = Store(spark, root)
    events = store.cart_events()
    got = sorted(
        tuple(r) for r in events.select("session_id", "seq", "op", "product_id", "quantity").collect()
    )
    expected_events = model_events(spark, root)
    def order(e):
        return tuple((x is None, x) for x in e)

    assert sorted(got, key=order) == sorted(expected_events, key=order)

    ids = {r["id"] for r in read_products(spark, root).select("id").collect()}
    carts, checkouts = replay(expected_events, ids)
    got_carts = {(r["session_id"], r["product_id"]): r["quantity"] for r in store.carts().collect()}
    assert got_carts == carts

    for width in (None, 10**11):
        audited = audit_checkouts(events, read_products(spark, root), width=width)
        got_checkouts = {r["seq"]: (r["n_items"], r["accepted"]) for r in audited.collect()}
        assert got_checkouts == {seq: (n, n > 0) for seq, n in checkouts.items()}


def events_df(spark, rows):
    data = [
        (s, seq, T0 + dt.timedelta(minutes=seq), op, pid, qty) for s, seq, op, pid, qty in rows
    ]
    return spark.createDataFrame(data, schemas.CART_EVENTS)


def products_df(spark):
    from decimal import Decimal

    rows = [(1, "one", "", Decimal("10.00"), Decimal("0"), 5, "1.jpg", T0), (2, "two", "", Decimal("2.50"), None, 0, None, None)]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


CASES = [
    ([("add", 1, 2), ("add", 1, 3)], {1: 5}),
    ([("add", 1, 2), ("set", 1, 7), ("add", 1, 1)], {1: 8}),
    ([("set", 1, 7), ("add", 1, 2), ("set", 1, 0)], {1: 2}),
    ([("add", 1, 2), ("remove", 1, None), ("set", 1, 7), ("add", 1, 1)], {1: 1}),
    ([("add", 9, 1), ("add", 1, 0), ("checkout", None, None)], {}),
    ([("add", 1, 1), ("checkout", None, None), ("checkout", None, None)], {1: 1}),
    ([("add", 1, 1), ("clear", None, None), ("add", 2, 4)], {2: 4}),
    ([("add", 1, 1), ("add", 2, 1), ("remove", 1, None), ("set", 2, 9), ("clear", None, None)], {}),
    ([("add", 1, 1), ("remove", 2, None), ("set", 1, -3), ("add", 1, 2), ("set", 1, 4)], {1: 4}),
]


@pytest.mark.parametrize("steps,expected", CASES)
def test_hand_cases(spark, steps, expected):
    rows = [(7, (i + 1) * 10, op, pid, qty) for i, (op, pid, qty) in enumerate(steps)]
    for width in (None, 7, 10):
        replayed = C.replay_carts(events_df(spark, rows), products_df(spark), width)
        got = {r["product_id"]: r["quantity"] for r in replayed.collect()}
        assert got == expected
    model_carts, model_checkouts = replay([(s, seq, op, pid, qty) for s, seq, op, pid, qty in rows], {1, 2})
    assert got == {p: q for (_, p), q in model_carts.items()}
    audited = {r["seq"]: r["n_items"] for r in audit_checkouts(events_df(spark, rows), products_df(spark), width=15).collect()}
    assert audited == model_checkouts


def test_checkouts_do_not_empty_and_refuse_empty_carts(spark):
    rows = [(1, 10, "add", 9, 1), (1, 20, "add", 1, 0), (1, 30, "checkout", None, None),
            (2, 11, "add", 1, 1), (2, 21, "checkout", None, None), (2, 31, "checkout", None, None)]
    got = {r["seq"]: r["accepted"] for r in audit_checkouts(events_df(spark, rows), products_df(spark)).collect()}
    assert got == {30: False, 21: True, 31: True}


def test_lines_of_products_that_left_the_catalog(spark):
    carts = spark.createDataFrame([(1, 1, 1)], schemas.CARTS)
    sessions = spark.createDataFrame([(1,)], "session_id bigint")
    empty_catalog = products_df(spark).filter("id = 2")
    values = C.cart_values(sessions, carts, empty_catalog).first()
    assert values["n_items"] == 1 and values["subtotal"] == 0
    assert C.priced_cart_lines(carts, empty_catalog).count() == 0
    assert C.cart_item_counts(sessions, carts).first()["n_items"] == 1


def test_decode_number_rules(spark):
    # Made-up requests exercising the numeric and precedence rules.
    reqs = [
        (1, 1, T0, T0, "POST", {"page": "cart"}, {"product_id": "1", "quantity": "2.9"}),
        (1, 2, T0, T0, "POST", {"page": "cart"}, {"product_id": "1.0", "quantity": "1e1"}),
        (1, 3, T0, T0, "POST", {"page": "cart"}, {"product_id": "1.5", "quantity": "0.5"}),
        (1, 4, T0, T0, "POST", {"page": "cart"}, {"product_id": "1", "quantity": "abc"}),
        (1, 5, T0, T0, "POST", {"page": "cart", "remove": "2"}, {"product_id": " 12", "quantity": "3"}),
        (1, 6, T0, T0, "POST", {"page": "cart", "remove": "2"}, {"update": "Update", "quantity-1": "4", "quantity-01": "5", "placeorder": "x"}),
        (1, 7, T0, T0, "POST", {"page": "cart", "remove": "01"}, {"placeorder": "Place Order"}),
        (1, 8, T0, T0, "GET", {"page": "products"}, {"product_id": "1", "quantity": "1"}),
    ]
    shop = spark.createDataFrame(reqs, schemas.SHOP_REQUESTS)
    acct = spark.createDataFrame([], schemas.ACCOUNT_REQUESTS)
    got = sorted(tuple(r) for r in decode_cart_requests(shop, acct).select("seq", "op", "product_id", "quantity").collect())
    assert got == [
        (3, "add", 1, 2),
        (5, "add", 1, 10),
        (7, "add", None, 0),
        (11, "add", 12, 3),
        (12, "remove", 2, None),
        (13, "set", 1, 4),
        (15, "checkout", None, None),
    ]
    for r in reqs:
        assert all(e[0] != "none" for e in decode_request(r[1], r[5], r[6]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_line_history_matches_sequential_model(spark, request, which):
    from basketry.operators.cart_history import cart_line_history

    from model import line_intervals

    root = request.getfixturevalue(which)
    store = Store(spark, root)
    ids = {r["id"] for r in read_products(spark, root).select("id").collect()}
    expected = sorted(line_intervals(model_events(spark, root), ids), key=lambda r: (r[0], r[1], r[2]))
    for width in (None, 7, 10**11):
        got = cart_line_history(store.cart_events(), read_products(spark, root), width=width)
        rows = sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[1], r[2]))
        assert rows == expected


def test_line_history_small_log(spark):
    from basketry.operators.cart_history import cart_line_history

    products = spark.createDataFrame([(1,), (2,)], "id bigint")
    rows = [
        (10, 1, "set", 1, 9),  # line absent: ignored
        (10, 2, "add", 1, 2),
        (10, 3, "add", 2, 1),
        (10, 4, "set", 1, 5),
        (10, 5, "add", 1, 1),
        (10, 6, "remove", 1, None),
        (10, 7, "remove", 1, None),  # already gone
        (10, 8, "add", 1, 3),
        (10, 9, "clear", None, None),
        (10, 10, "add", 3, 4),  # unknown product
        (10, 11, "add", 2, 0),  # not positive
        (10, 12, "add", 2, 2),
        (20, 1, "clear", None, None),
    ]
    got = sorted(tuple(r) for r in cart_line_history(events_df(spark, rows), products, width=3).collect())
    assert got == [
        (10, 1, 2, 6, "remove", 2, 3, 1, 6),
        (10, 1, 8, 9, "clear", 1, 3, 0, 3),
        (10, 2, 3, 9, "clear", 1, 1, 0, 1),
        (10, 2, 12, None, None, 1, 2, 0, 2),
    ]
