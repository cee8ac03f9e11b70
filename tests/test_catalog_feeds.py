import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions import NUMERIC_PATTERN
from basketry.operators import catalog as K
from basketry.operators import feeds as FD
from basketry.operators import sketches as SK
from basketry.operators.carts import positive_adds, valid_adds
from basketry.plans import catalog, traffic
from basketry.plans.store import Store
from basketry.sources import read_catalog_json, read_products

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def products(spark, rows):
    full = [(i, f"p{i}", "", Decimal("1.00"), Decimal("0"), 1, None, d) for i, d in rows]
    return spark.createDataFrame(full, schemas.PRODUCTS)


def test_pages_cover_each_product_once_and_match_single_pages(spark, odd):
    prods = read_products(spark, odd)
    pages = K.export_catalog_pages(prods).collect()
    assert len(pages) == prods.count() == len({r["id"] for r in pages})
    by_page = {}
    for r in pages:
        by_page.setdefault(r["page"], {})[r["slot"]] = r["id"]
    last = max(by_page)
    assert all(len(v) == 4 for k, v in by_page.items() if k != last)
    for page in (1, 2, last, last + 1):
        single = {r["slot"]: r["id"] for r in K.catalog_page(prods, page).collect()}
        assert single == by_page.get(page, {})


def test_catalog_order_ties_and_null_dates(spark):
    d = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    prods = products(spark, [(1, d), (2, d), (3, None), (4, d - dt.timedelta(days=1))])
    assert [r["id"] for r in K.recent_products(prods).collect()] == [2, 1, 4, 3]
    nine = products(spark, [(i, d + dt.timedelta(hours=i)) for i in range(1, 10)])
    assert [K.catalog_page(nine, p).count() for p in (1, 3, 4)] == [4, 1, 0]
    with pytest.raises(ValueError):
        K.catalog_page(nine, 0)
    links = {r["id"]: (r["page"], r["has_prev"], r["has_next"]) for r in K.export_catalog_pages(nine).collect()}
    assert links[9] == (1, False, True) and links[1] == (3, True, False)


def test_lookup_matches_numeric_ids(spark):
    prods = products(spark, [(12, T0)])
    asks = ["12", " 12", "012", "12.0", "1.2e1", "12.5", "abc", "", None, "13"]
    # Made-up product page requests.
    reqs = spark.createDataFrame(
        [(1, i, T0, T0, "GET", {"page": "product", **({"id": a} if a is not None else {})}, {}) for i, a in enumerate(asks)],
        schemas.SHOP_REQUESTS,
    )
    found = {r["seq"]: r["found"] for r in K.lookup_products(reqs, prods).collect()}
    assert [found[i] for i in range(len(asks))] == [True] * 5 + [False] * 5


def test_listing_impressions_match_brute_force(spark, sf001):
    got = {r["id"]: (r["impressions"], r["sessions"]) for r in catalog.catalog_page_impressions(spark, sf001).collect()}
    import re

    ordered = sorted(
        read_products(spark, sf001).select("id", "date_added").collect(),
        key=lambda r: (r["date_added"] is None, -(r["date_added"].timestamp() if r["date_added"] else 0), -r["id"]),
    )
    numeric = re.compile(NUMERIC_PATTERN, re.ASCII)
    shown = {}
    reqs = Store(spark, sf001).shop_requests().filter(F.col("query")["page"] == "products").collect()
    for r in reqs:
        p = r["query"].get("p")
        page = int(float(p.strip())) if p is not None and numeric.match(p) else 1
        if page < 1:
            continue
        for row in ordered[4 * page - 4 : 4 * page]:
            shown.setdefault(row["id"], []).append(r["session_id"])
    assert got == {k: (len(v), len(set(v))) for k, v in shown.items()}


def test_catalog_json_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-feed-json-")
    files = {
        "a.json": [{"id": 1, "title": "", "image": "data:image/png;base64,AAAA", "price": "12.50", "category": "Toys "}],
        "b.json": [{"id": None, "title": "T", "image": None, "price": None, "category": None}, {"id": 2}],
    }
    for name, entries in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            json.dump({"products": entries}, fh, indent=2)
    rows = read_catalog_json(spark, folder).collect()
    got = {os.path.basename(r["source"]): [e.asDict() for e in r["products"]] for r in rows}
    assert got["a.json"] == [{"id": 1, "title": "", "image": "data:image/png;base64,AAAA", "price": Decimal("12.50"), "category": "Toys "}]
    assert got["b.json"][1] == {"id": 2, "title": None, "image": None, "price": None, "category": None}


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.CATALOG_FEED)


def test_duplicate_feeds_compare_content_with_nulls(spark):
    e1 = [(1, "a", None, Decimal("1.00"), None), (2, None, "x", None, "c")]
    e2 = [(2, None, "x", None, "c"), (1, "a", None, Decimal("1.00"), None)]
    f = feed(spark, [
        (10, "s1", T0, e1),
        (11, "s2", T0 + dt.timedelta(days=1), e1),
        (9, "s3", T0 + dt.timedelta(days=2), e2),
        (12, "s4", T0, []),
        (13, "s5", T0 - dt.timedelta(days=1), []),
    ])
    got = {r["feed_id"]: r["original_feed_id"] for r in FD.duplicate_feeds(f).collect()}
    assert got == {11: 10, 12: 13}


def test_feed_quality_and_merge(spark):
    prods = products(spark, [(1, T0), (2, T0)])
    f = feed(spark, [
        (1, "s", T0, [(1, "  ", None, Decimal("2.00"), "A"), (1, "New", "i.png", None, "a "), (7, "x", "y", Decimal("1.00"), None), (None, "", "z", None, None)]),
        (2, "s", T0 + dt.timedelta(days=1), None),
    ])
    q = {r["feed_id"]: tuple(r)[1:] for r in FD.feed_quality_report(f, prods).collect()}
    assert q == {1: (4, 2, 2, 1, 2, 1), 2: (0, 0, 0, 0, 0, 0)}
    winners = FD.winning_entries(FD.flatten_feed(f))
    merged = {r["id"]: (r["name"], r["price"], r["img"]) for r in FD.merge_feed_prices(prods, winners).collect()}
    assert merged == {1: ("New", Decimal("1.00"), "i.png"), 2: ("p2", Decimal("1.00"), None)}
    again = FD.merge_feed_prices(FD.merge_feed_prices(prods, winners), winners)
    assert sorted(again.collect()) == sorted(FD.merge_feed_prices(prods, winners).collect())
    cats = {r["category"]: r["n_products"] for r in FD.catalog_price_by_category(winners).collect()}
    assert cats == {"a": 1, None: 1}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sketches_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    s = Store(spark, root)
    daily = {r["day"]: r["sessions_estimate"] for r in traffic.approx_daily_active_sessions(spark, root).collect()}
    from basketry.functions import utc_date

    exact = {r["day"]: r["n"] for r in s.raw_shop_requests().groupBy(utc_date("ts").alias("day")).agg(F.count_distinct("session_id").alias("n")).collect()}
    assert daily.keys() == exact.keys()
    assert all(abs(daily[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    adds, given = valid_adds(s.cart_events(), s.products()), positive_adds(s.cart_events())
    counts = {r["product_id"]: r["n"] for r in adds.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    hits = {r["product_id"]: r["adds_estimate"] for r in SK.top_added_products(given, s.products()).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= hits.keys()
    assert all(counts[p] >= 0.005 * total and abs(v - counts[p]) <= 0.05 * counts[p] for p, v in hits.items())
    reach = {r["product_id"]: r["sessions_estimate"] for r in traffic.approx_product_reach(spark, root).collect()}
    sessions = {r["product_id"]: r["n"] for r in adds.groupBy("product_id").agg(F.count_distinct("session_id").alias("n")).collect()}
    assert reach.keys() == sessions.keys()
    assert all(abs(reach[p] - n) <= 0.05 * n for p, n in sessions.items())
