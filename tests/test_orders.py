"""Orders, sales, settled account requests, visits and prices against plain models."""

from collections import Counter
from decimal import Decimal

import pytest

from basketry.operators.scan import chunk_width
from basketry.plans import carts, catalog, traffic
from basketry.plans.store import Store

from model import MAX_PHOTO


def settle(users, requests):
    """Answer requests one at a time: seq -> (outcome, user_id)."""
    table, out = {u["id"]: dict(u) for u in users}, {}
    low = lambda s: None if s is None else s.lower()
    for r in sorted(requests, key=lambda r: r["seq"]):
        op, given = r["op"], r["password_digest"]
        mismatch = given is None or given != r["confirm_digest"]
        by_mail = [i for i, u in table.items() if r["email"] is not None and low(u["email"]) == low(r["email"])]
        by_token = [i for i, u in table.items() if r["token"] and u["token"] == r["token"]]
        if op == "signup":
            out[r["seq"]] = ("password_mismatch", None) if mismatch else ("email_exists", None) if by_mail else ("created", r["seq"])
            if out[r["seq"]][1]:
                table[r["seq"]] = {"id": r["seq"], "email": r["email"], "password_digest": given, "status": 0, "token": r["token"]}
        elif op == "signin":
            ids = [i for i in by_mail if given is not None and table[i]["password_digest"] == given and table[i]["status"] == 1]
            out[r["seq"]] = ("accepted", min(ids)) if ids else ("refused", None)
        elif op == "verify":
            out[r["seq"]] = ("verified", min(by_token)) if by_token else ("unknown_token", None)
            for i in by_token:
                table[i]["status"] = 1
        elif op == "forgot":
            out[r["seq"]] = ("found", min(by_mail)) if by_mail else ("not_found", None)
        elif op == "reset":
            out[r["seq"]] = ("password_mismatch", None) if mismatch else ("updated", min(by_token)) if by_token else ("unknown_token", None)
            for i in by_token if not mismatch else []:
                table[i]["password_digest"] = given
        elif op == "profile":
            who = r["user_id"]
            bad = "password_mismatch" if mismatch else "photo_too_big" if (r["photo_size"] or 0) > MAX_PHOTO else "unknown_user" if who not in table else None
            out[r["seq"]] = (bad, None) if bad else ("updated", who)
            if not bad:
                table[who]["password_digest"] = given
        elif op == "logout":
            out[r["seq"]] = ("signed_out", None)
    return out, table


@pytest.fixture(autouse=True)
def short_chunks(monkeypatch):
    """Cut sessions into chunks of few rows, as long ones are."""
    for module in ("store", "orders"):
        monkeypatch.setattr(f"basketry.plans.{module}.chunk_width", lambda df, order: chunk_width(df, order, 100))


@pytest.fixture(scope="module", params=["odd", "sf0001"])
def root(request):
    return request.getfixturevalue(request.param)


def test_visits(spark, root):
    s = Store(spark, root)
    ordered = {r["seq"] // 2 for r in carts.audit_checkouts(spark, root).filter("accepted").collect()}
    want, last = {}, {}
    for r in sorted(s.shop_requests().collect(), key=lambda r: r["seq"]):
        k, page = r["session_id"], r["query"].get("page") or ("" if r["query"].get("page") == "" else "home")
        n, ts = last.get(k, (0, None))
        n += ts is None or (r["ts"] - ts).total_seconds() > 1800
        last[k] = n, r["ts"]
        v = want.setdefault((k, n), [r["ts"], None, 0, page, None, False])
        v[1], v[2], v[4], v[5] = r["ts"], v[2] + 1, page, v[5] or r["seq"] in ordered
    got = traffic.split_visits(spark, root).collect()
    assert len(got) == len(want) and {tuple(r)[:2]: list(r)[2:] for r in got} == want


def test_price_history(spark, root):
    want, price = [], {}
    for f in sorted(Store(spark, root).catalog_feed().collect(), key=lambda f: (f["fetched_at"], f["feed_id"])):
        new = {e["id"]: e["price"] for e in f["products"] or [] if e and e["id"] is not None and e["price"] is not None}
        for i, p in new.items():
            if i not in price or price[i][1] != p:
                if i in price:
                    price[i][4] = f["fetched_at"]
                price[i] = [i, p, f["feed_id"], f["fetched_at"], None]
                want.append(price[i])
    got = catalog.build_price_history(spark, root).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))
