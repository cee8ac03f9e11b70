"""Paths, forecasts, price drops and product views against plain models."""

import datetime as dt
import os
import random
import re
import shutil
import tempfile
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from test_streaming import PIECES, split_logs
from basketry.functions import utc_date
from basketry.operators import demand as D
from basketry.operators import paths as P
from basketry.operators.carts import valid_adds
from basketry.operators.feeds import build_price_history, flatten_feed
from basketry.operators.price_drops import add_price_then
from basketry.plans import accounts, carts, catalog, traffic
from basketry.plans.store import Store
from basketry.streaming import views

TRAIL = "session_id long, seq long, page string, ordering boolean"


def follows(trail, path):
    pages = iter(trail)
    return all(page in pages for page in path)


def test_paths_equal_a_search_of_all_sequences(spark):
    rng = random.Random(5)
    trails = {s: [rng.choice("aabbcd") for _ in range(rng.randrange(1, 9))] for s in range(60)}
    trails[60] = ["a", "b"] * 200
    rows = [(s, 10 * i + s % 7, page, s % 3 == 0) for s, trail in trails.items() for i, page in enumerate(trail)]
    want, grown = {}, [()]
    least = 7  # 21 sessions order, and a share of 3/10 of them is 6.3.
    while grown:
        tried = [path + (page,) for path in grown for page in "abcd"]
        counts = {path: Counter(s % 3 == 0 for s, trail in trails.items() if follows(trail, path)) for path in tried}
        grown = [path for path in tried if counts[path][True] >= least]
        want |= {path: (counts[path][True], counts[path][False]) for path in grown}
    # Chunks of 50 cut the long trail into many parts.
    found = P.frequent_paths(spark.createDataFrame(rows, TRAIL), Fraction(3, 10), 2, 50).collect()
    assert len(found) == len(want) and {tuple(r.path): (r.ordering_sessions, r.other_sessions) for r in found} == want
    assert max(map(len, want)) > 2


def test_trails_end_with_the_first_order(spark, odd):
    first = {}
    for r in carts.audit_checkouts(spark, odd).filter("accepted").collect():
        first[r.session_id] = min(first.get(r.session_id, r.seq // 2), r.seq // 2)
    trails = defaultdict(dict)
    for r in Store(spark, odd).raw_shop_requests().select("session_id", "seq", F.col("query")["page"].alias("page")).collect():
        if r.seq <= first.get(r.session_id, r.seq):
            trails[r.session_id][r.seq] = r.page or "home"
    trails = {s: [trail[seq] for seq in sorted(trail)] for s, trail in trails.items()}
    rows = traffic.frequent_checkout_paths(spark, odd).collect()
    assert len(rows) == len({tuple(r.path) for r in rows}) > 50
    for r in random.Random(1).sample(rows, 40):
        counts = Counter(s in first for s, trail in trails.items() if follows(trail, r.path))
        assert (r.ordering_sessions, r.other_sessions) == (counts[True], counts[False])


def test_no_orders_give_no_paths(spark):
    for rows in ([], [(1, 1, "a", False)]):
        assert P.frequent_paths(spark.createDataFrame(rows, TRAIL), Fraction(3, 10), 1, 10).count() == 0


def test_forecasts_beat_the_week_before(spark, sf001):
    s = Store(spark, sf001)
    last_day = s.raw_shop_requests().agg(F.max(utc_date("ts"))).first()[0]
    adds = valid_adds(s.cart_events(), s.products())
    forecasts = D.forecast_demand(D.weekly_demand(adds, last_day), s.products())
    errors = D.forecast_errors(forecasts).first()
    assert errors.forecast_error <= 0.8 * errors.week_before_error
    counted = Counter((r.product_id, (r.ts.astimezone(dt.timezone.utc).date() - last_day).days) for r in adds.collect())
    weekly = Counter()
    for (product, days), n in counted.items():
        weekly[product, (days - 1) // 7] += n
    rows = forecasts.collect()
    assert len(rows) == 5 * s.products().count() and all(r.forecast >= 0 for r in rows)
    assert all((r.demand, r.before) == (weekly[r.id, r.week], weekly[r.id, r.week - 1]) for r in rows)


def test_forecasts_use_earlier_weeks_only(spark):
    products = spark.createDataFrame([(1,), (2,)], "id long")
    past = [(1, week, 5 + week % 3) for week in range(-12, -2)]
    later = [(1, -2, 900), (2, -1, 70)]
    found = [
        {(r.id, r.week): r.forecast for r in D.forecast_demand(spark.createDataFrame(rows, "id long, week int, demand long"), products).collect()}
        for rows in (past, past + later)
    ]
    assert all(found[0][i, week] == found[1][i, week] for i in (1, 2) for week in (-4, -3, -2))
    assert found[0][1, 0] != found[1][1, 0]


@pytest.fixture(scope="module")
def price_at(spark, odd):
    periods = defaultdict(list)
    for r in build_price_history(flatten_feed(Store(spark, odd).catalog_feed())).collect():
        periods[r.id].append((r.valid_from, r.feed_id, r.price))
    listed = {r.id: r.price for r in Store(spark, odd).products().collect()}

    def price(product, ts=None):
        known = [p for p in periods[product] if ts is None or p[0] <= ts]
        return max(known)[2] if known else listed[product]

    return price


def test_mails_name_every_price_drop(spark, odd, price_at):
    s = Store(spark, odd)
    profiles = {r.session_id: r for r in accounts.lookup_profiles(spark, odd).collect()}
    last, latest = {}, {}
    for r in valid_adds(s.cart_events(), s.products()).collect():
        last[r.session_id, r.product_id] = max(last.get((r.session_id, r.product_id), (0, None)), (r.seq, r.ts))
    for r in s.carts().collect():
        if r.session_id in profiles:
            key = profiles[r.session_id].id, r.product_id
            latest[key] = max(latest.get(key, (0,)), (*last[r.session_id, r.product_id], r.session_id))
    want = {}
    for (user, product), (_, ts, session) in latest.items():
        if price_at(product) < price_at(product, ts):
            want[user, product] = (session, profiles[session].email, price_at(product, ts), price_at(product))
    names = {r.id: r.name for r in s.products().collect()}
    rows = accounts.notify_price_drops(spark, odd).collect()
    assert len(rows) == len(want) > 0
    assert {(r.user_id, r.product_id): (r.session_id, r.recipient, r.old_price, r.new_price) for r in rows} == want
    assert all(names[r.product_id] in r.body and f"{r.new_price:.2f}" in r.body for r in rows)


def test_a_price_counts_from_its_first_moment(spark):
    at = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 5)]
    periods = spark.createDataFrame([(1, 7, at[1], 10), (1, 8, at[1], 20), (1, 9, at[3], 30)], "id long, feed_id long, valid_from timestamp, price int")
    rows = spark.createDataFrame([(1, t) for t in at] + [(2, at[3])], "product_id long, ts timestamp")
    found = sorted((r.product_id, r.ts.day, r.feed_price) for r in add_price_then(rows, periods).collect())
    assert [f[2] for f in found] == [None, 20, 20, 30, None]


def views_and_adds(spark, root):
    """What each timely view leads to, by comparing it with every add."""
    s, limit = Store(spark, root), dt.timedelta(hours=1)
    timely = {r.seq for r in s.raw_shop_requests().collect() if r.received_at <= r.ts + limit}
    shown = {r.seq: r.id for r in catalog.lookup_products(spark, root).filter("found").collect() if r.seq in timely}
    adds = defaultdict(list)
    for r in valid_adds(s.cart_events(), s.products()).collect():
        if r.seq // 2 in timely:
            adds[r.session_id, r.product_id].append((r.seq // 2, r.ts, r.quantity))
    want = {}
    for r in s.shop_requests().filter(F.col("query")["page"] == "product").collect():
        if r.seq in shown:
            led = [a for a in adds[r.session_id, shown[r.seq]] if a[0] > r.seq and a[1] <= r.ts + dt.timedelta(minutes=30)]
            first = min(led) if led else (None, None, None)
            want[r.seq] = (r.session_id, r.ts, shown[r.seq], first[0], first[2])
    return want


def test_views_lead_to_adds_across_restarts(spark, sf0001):
    root, run = tempfile.mkdtemp(prefix="run-views-"), tempfile.mkdtemp(prefix="run-views-job-")
    for pieces in (1, PIECES // 2, PIECES, PIECES):
        split_logs(sf0001, root, pieces)
        rows = views.stream_view_to_add(spark, root, run).collect()
    want = views_and_adds(spark, sf0001)
    assert len(rows) == len(want) and {r.seq: (r.session_id, r.ts, r.product_id, r.add_seq, r.quantity) for r in rows} == want
    assert any(w[3] for w in want.values()) and not all(w[3] for w in want.values())


def test_views_of_one_unsorted_file(spark, odd):
    rows = views.stream_view_to_add(spark, odd).collect()
    want = views_and_adds(spark, odd)
    assert len(rows) == len(want) and {r.seq: (r.session_id, r.ts, r.product_id, r.add_seq, r.quantity) for r in rows} == want


def test_adds_are_compared_with_views_of_their_time_only(spark):
    """A session that keeps asking for one product is not compared with its whole past."""
    start = dt.datetime(2026, 1, 5)
    times = [start + dt.timedelta(minutes=m) for m in (0, 29, 30, 31, 59, 60, 89, 90, 91, 119, 120, 121, 150, 300)]
    seen = spark.createDataFrame([(1, i, t, 7) for i, t in enumerate(times)], views.VIEWS_SCHEMA)
    adds = spark.createDataFrame([(1, 2 * i + 1, t, 7, i) for i, t in enumerate(times[::-1])], "session_id long, seq long, ts timestamp, product_id long, quantity long")
    got = views.adds_after_views(seen, adds)
    near = lambda v, a: -dt.timedelta(hours=1) <= a - v <= dt.timedelta(minutes=30)
    assert as_rows(got) == sorted((i, j, j) for i, v in enumerate(times) for j, a in enumerate(times[::-1]) if j > i and near(v, a))
    plan = got._jdf.queryExecution().executedPlan().toString()
    keys = re.search(r"Join \[([^\]]*)\]", plan).group(1)
    assert len(re.findall(r"session_id#|product_id#|unix_seconds", keys)) == 3


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_steps_hold_one_place_per_page(spark):
    """Steps are shuffled for every page that paths grow by, so they hold no page names."""
    trail = spark.createDataFrame([(1, 1, "home", True), (1, 2, "cart", True), (1, 3, "home", True)], TRAIL)
    steps = P.next_steps(trail, ["cart", "home"], 2)
    assert {r.at: r.steps for r in steps.collect()} == {1: [2, 3], 2: [None, 3], 3: [None, None]}
