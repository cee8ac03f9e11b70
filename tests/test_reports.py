from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.operators import accounts as A
from basketry.plans import accounts, carts, traffic
from basketry.plans.store import Store
from basketry.sources import read_users


def union_find_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_linked_accounts_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    users = [r.asDict() for r in read_users(spark, root).collect()]
    pairs = []
    by_token, by_email = defaultdict(list), defaultdict(list)
    for u in users:
        if u["token"]:
            by_token[u["token"]].append(u["id"])
        by_email[u["email"].lower()].append(u["id"])
    s = Store(spark, root)
    signed = A.judge_signins(s.account_ops("signin"), s.users()).filter("accepted").collect()
    by_session = defaultdict(list)
    for r in signed:
        by_session[r["session_id"]].append(r["user_id"])
    for members in list(by_token.values()) + list(by_email.values()) + list(by_session.values()):
        pairs += [(members[0], m) for m in members[1:]]
    expected = union_find_groups(pairs, [u["id"] for u in users])
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in accounts.linked_accounts(spark, root).collect()}
    assert got == expected


def test_activity_and_value_summaries(spark, odd):
    s = Store(spark, odd)
    shop = s.shop_requests().collect()
    acct = s.account_requests().collect()
    events = s.cart_events().collect()
    expected = defaultdict(lambda: [0, 0, None, None, 0])
    for r in shop:
        e = expected[r["session_id"]]
        e[0] += 1
        e[2] = r["ts"] if e[2] is None else min(e[2], r["ts"])
        e[3] = r["ts"] if e[3] is None else max(e[3], r["ts"])
    for r in acct:
        e = expected[r["session_id"]]
        e[1] += 1
        e[2] = r["ts"] if e[2] is None else min(e[2], r["ts"])
        e[3] = r["ts"] if e[3] is None else max(e[3], r["ts"])
    for r in events:
        expected[r["session_id"]][4] += 1
    got = {r["session_id"]: list(r)[1:] for r in traffic.session_activity_summary(spark, odd).collect()}
    assert got == {k: v for k, v in expected.items()}

    values = {r["session_id"]: r for r in carts.session_cart_value(spark, odd).collect()}
    assert set(values) == {r["session_id"] for r in shop}
    lines = s.carts().collect()
    prices = {r["id"]: r["price"] for r in s.products().collect()}
    for sid, v in values.items():
        mine = [l for l in lines if l["session_id"] == sid]
        assert v["n_items"] == len(mine)
        assert v["units"] == sum(l["quantity"] for l in mine)
        assert v["subtotal"] == sum((prices[l["product_id"]] * l["quantity"] for l in mine), 0)


def test_cart_totals_shipping_choice(spark, odd):
    s = Store(spark, odd)
    totals = {r["session_id"]: r for r in carts.cart_totals(spark, odd).collect()}
    assert set(totals) == {r["session_id"] for r in s.carts().collect()}
    cart = s.shop_requests().filter(F.col("query")["page"] == "cart").collect()
    latest = {}
    for r in cart:
        f = r["form"]
        from model import decode_request

        if any(e[0] == "checkout" for e in decode_request(r["seq"], r["query"], f)):
            if r["session_id"] not in latest or latest[r["session_id"]][0] < r["seq"]:
                latest[r["session_id"]] = (r["seq"], f.get("shipping") == "1")
    for sid, t in totals.items():
        ship = latest.get(sid, (None, False))[1]
        assert t["shipping"] == (200 if ship else 0)
        assert t["total"] == t["discounted"] + t["shipping"]
        assert abs(t["discounted"] - t["subtotal"] / 2) <= 0.005


def test_session_funnel_flags(spark, odd):

    got = {r["session_id"]: r for r in carts.session_funnel(spark, odd).collect()}
    s = Store(spark, odd)
    shop = s.raw_shop_requests().collect()
    assert set(got) == {r["session_id"] for r in shop}
    pages = defaultdict(set)
    for r in shop:
        pages[r["session_id"]].add(r["query"].get("page", "home"))
    audited = carts.audit_checkouts(spark, odd).collect()
    tried = {r["session_id"] for r in audited}
    accepted = {r["session_id"] for r in audited if r["accepted"]}
    ids = {r["id"] for r in s.products().select("id").collect()}
    added = {r["session_id"] for r in s.cart_events().collect() if r["op"] == "add" and r["product_id"] in ids and (r["quantity"] or 0) > 0}
    for sid, r in got.items():
        assert (r["listing"], r["product"]) == ("products" in pages[sid], "product" in pages[sid])
        assert (r["valid_add"], r["checkout"], r["accepted"]) == (sid in added, sid in tried, sid in accepted)
        reached = [st for st in ("listing", "product", "valid_add", "checkout", "accepted") if r[st]]
        assert r["furthest"] == (reached[-1] if reached else "none")


def test_product_view_to_cart_counts(spark, odd):
    import math
    import re

    from basketry.functions import NUMERIC_PATTERN
    from basketry.plans import catalog

    numeric = re.compile(NUMERIC_PATTERN, re.ASCII)
    s = Store(spark, odd)
    ids = {r["id"] for r in s.products().select("id").collect()}
    views, view_sessions = defaultdict(int), defaultdict(set)
    for r in s.shop_requests().collect():
        if r["query"].get("page") != "product":
            continue
        t = r["query"].get("id")
        if t is None or not numeric.match(t):
            continue
        v = float(t.strip())
        if math.isfinite(v) and v == math.floor(v) and int(v) in ids:
            views[int(v)] += 1
            view_sessions[int(v)].add(r["session_id"])
    adds, add_sessions, units = defaultdict(int), defaultdict(set), defaultdict(int)
    for r in s.cart_events().collect():
        if r["op"] == "add" and r["quantity"] is not None and r["quantity"] > 0 and r["product_id"] in ids:
            adds[r["product_id"]] += 1
            add_sessions[r["product_id"]].add(r["session_id"])
            units[r["product_id"]] += r["quantity"]
    got = {r["id"]: tuple(r)[1:] for r in catalog.product_view_to_cart(spark, odd).collect()}
    assert got == {
        p: (views[p], len(view_sessions[p]), adds[p], len(add_sessions[p]), units[p]) for p in ids
    }


def test_funnel_step_latency(spark, odd):
    s = Store(spark, odd)
    first_listing = {}
    for r in s.raw_shop_requests().collect():
        if r["query"].get("page") == "products":
            first_listing[r["session_id"]] = min(first_listing.get(r["session_id"], r["ts"]), r["ts"])
    ids = {r["id"] for r in s.products().select("id").collect()}
    first_add = {}
    for r in s.cart_events().collect():
        if r["op"] == "add" and r["product_id"] in ids and (r["quantity"] or 0) > 0:
            first_add[r["session_id"]] = min(first_add.get(r["session_id"], r["ts"]), r["ts"])
    first_ok = {}
    for r in carts.audit_checkouts(spark, odd).collect():
        if r["accepted"]:
            first_ok[r["session_id"]] = min(first_ok.get(r["session_id"], r["ts"]), r["ts"])

    def gap(start, end):
        if end is None or end < start:
            return None
        return int((end - start).total_seconds())

    got = {r["session_id"]: (r["seconds_to_add"], r["seconds_to_checkout"]) for r in carts.funnel_step_latency(spark, odd).collect()}
    assert got == {
        sid: (gap(t, first_add.get(sid)), gap(t, first_ok.get(sid))) for sid, t in first_listing.items()
    }
