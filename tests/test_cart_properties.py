import datetime as dt
import random

from basketry import schemas
from basketry.operators import carts as C
from basketry.operators.checkouts import audit_checkouts

from model import replay

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
PRODUCTS = (1, 2, 3, 9)
QUANTITIES = (-1, 0, 1, 3, None)


def random_sessions(seed, sessions=400, longest=14):
    """Random event sequences over a small alphabet, one session each."""
    rng = random.Random(seed)
    rows = []
    seq = 0
    for s in range(sessions):
        for _ in range(rng.randint(0, longest)):
            seq += rng.randint(1, 3)
            op = rng.choice(["add", "add", "set", "remove", "clear", "checkout"])
            pid = rng.choice(PRODUCTS) if op in ("add", "set", "remove") else None
            qty = rng.choice(QUANTITIES) if op in ("add", "set") else None
            rows.append((s, seq, op, pid, qty))
    return rows


def catalog(spark):
    from decimal import Decimal

    rows = [(p, f"p{p}", "", Decimal("1.00"), None, 1, None, None) for p in (1, 2, 3)]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def test_random_logs_match_model_whatever_order_and_partitioning(spark):
    rows = random_sessions(7)
    products = catalog(spark)
    expected_carts, expected_checkouts = replay(rows, {1, 2, 3})
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    data = [(s, seq, T0 + dt.timedelta(seconds=seq), op, p, q) for s, seq, op, p, q in shuffled]
    events = spark.createDataFrame(data, schemas.CART_EVENTS)
    for parts in (1, 16):
        ev = events.repartition(parts)
        for width in (None, 4):
            got = {(r["session_id"], r["product_id"]): r["quantity"] for r in C.replay_carts(ev, products, width).collect()}
            assert got == expected_carts
        for width in (None, 5):
            audited = {r["seq"]: r["n_items"] for r in audit_checkouts(ev, products, width=width).collect()}
            assert audited == expected_checkouts


def test_incremental_changes_equal_full_replay(spark):
    rows = random_sessions(11)
    products = catalog(spark)
    data = [(s, seq, T0 + dt.timedelta(seconds=seq), op, p, q) for s, seq, op, p, q in rows]
    events = spark.createDataFrame(data, schemas.CART_EVENTS)
    cut = T0 + dt.timedelta(seconds=rows[len(rows) // 2][1])
    previous = C.carts_as_of(events, products, cut)
    later = events.filter(events.ts >= cut)
    merged = {tuple(r) for r in C.apply_cart_changes(previous, later, products).collect()}
    assert merged == {tuple(r) for r in C.replay_carts(events, products).collect()}


def test_random_logs_line_history_matches_model(spark):
    from basketry.operators.cart_history import cart_line_history

    from model import line_intervals

    rows = random_sessions(23)
    products = catalog(spark)
    expected = sorted(line_intervals(rows, {1, 2, 3}), key=lambda r: (r[0], r[1], r[2]))
    shuffled = rows[:]
    random.Random(5).shuffle(shuffled)
    data = [(s, seq, T0 + dt.timedelta(seconds=seq), op, p, q) for s, seq, op, p, q in shuffled]
    events = spark.createDataFrame(data, schemas.CART_EVENTS)
    for parts in (1, 16):
        for width in (None, 3):
            got = cart_line_history(events.repartition(parts), products, width)
            assert sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[1], r[2])) == expected
