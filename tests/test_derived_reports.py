"""Brute-force checks of reports built on the cart and account jobs."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from basketry.plans import accounts, carts, catalog
from basketry.plans.store import Store

from model import MAX_PHOTO, replay, replay_accounts, session_users


def utc_day(ts):
    return ts.replace(tzinfo=dt.timezone.utc).date() if ts.tzinfo is None else ts.astimezone(dt.timezone.utc).date()


@pytest.fixture(scope="module")
def odd_data(spark, odd):
    s = Store(spark, odd)
    users = [r.asDict() for r in s.users().collect()]
    reqs = [r.asDict() for r in s.account_requests().collect()]
    events = [tuple(r) for r in s.cart_events().select("session_id", "seq", "op", "product_id", "quantity").collect()]
    ev_ts = {(r["seq"], r["product_id"]): r["ts"] for r in s.cart_events().collect()}
    products = {r["id"]: r.asDict() for r in s.products().collect()}
    shop_sessions = {r["session_id"] for r in s.raw_shop_requests().select("session_id").collect()}
    return dict(users=users, reqs=reqs, events=events, ev_ts=ev_ts, products=products, shop_sessions=shop_sessions)


def test_account_outcome_summary(spark, odd, odd_data):
    users, reqs = odd_data["users"], odd_data["reqs"]
    def lower(s):
        return None if s is None else s.lower()

    counts = Counter()
    taken = {lower(u["email"]) for u in users}
    tokens = {u["token"] for u in users if u["token"]}
    ids = {u["id"] for u in users}
    created = set()
    for r in sorted(reqs, key=lambda r: r["seq"]):
        mismatch = r["password_digest"] is None or r["confirm_digest"] is None or r["password_digest"] != r["confirm_digest"]
        op = r["op"]
        if op == "signup":
            k = lower(r["email"])
            if mismatch:
                counts[("signup", "password_mismatch")] += 1
            elif k is not None and (k in taken or k in created):
                counts[("signup", "email_exists")] += 1
            else:
                counts[("signup", "created")] += 1
                if k is not None:
                    created.add(k)
        elif op == "verify":
            counts[("verify", "verified" if r["token"] and r["token"] in tokens else "unknown_token")] += 1
        elif op == "reset":
            out = "password_mismatch" if mismatch else ("updated" if r["token"] and r["token"] in tokens else "unknown_token")
            counts[("reset", out)] += 1
        elif op == "profile":
            if mismatch:
                out = "password_mismatch"
            elif (r["photo_size"] or 0) > MAX_PHOTO:
                out = "photo_too_big"
            elif r["user_id"] is None or r["user_id"] not in ids:
                out = "unknown_user"
            else:
                out = "updated"
            counts[("profile", out)] += 1
        elif op == "signin":
            k, pd = lower(r["email"]), r["password_digest"]
            ok = any(lower(u["email"]) == k and u["password_digest"] == pd and u["status"] == 1 for u in users) if k and pd else False
            counts[("signin", "accepted" if ok else "refused")] += 1
        elif op == "forgot":
            k = lower(r["email"])
            counts[("forgot", "found" if k is not None and k in taken else "not_found")] += 1
    got = {(r["op"], r["outcome"]): r["n_requests"] for r in accounts.account_outcome_summary(spark, odd).collect()}
    assert got == dict(counts)


def test_signup_funnel_and_identity_reports(spark, odd, odd_data):
    users, reqs = odd_data["users"], odd_data["reqs"]
    final, outcomes = replay_accounts(users, reqs)
    per_day = defaultdict(lambda: [0, 0, 0])
    for r in reqs:
        if r["op"] == "signup":
            d = per_day[utc_day(r["ts"])]
            d[0] += 1
            if outcomes[r["seq"]] == "created":
                d[1] += 1
                d[2] += final[r["seq"]]["status"] == 1
    got = {r["day"]: [r["signups"], r["created"], r["verified_later"]] for r in accounts.signup_daily_funnel(spark, odd).collect()}
    assert got == dict(per_day)

    state = session_users(users, reqs)
    by_id = {u["id"]: u for u in users}
    profiles = {r["session_id"]: tuple(r)[1:] for r in accounts.lookup_profiles(spark, odd).collect()}
    assert profiles == {
        sid: (uid, by_id[uid]["full_name"], by_id[uid]["email"], by_id[uid]["photo"])
        for sid, (uid, _) in state.items()
        if uid is not None and uid in by_id
    }

    cart_lines, _ = replay(odd_data["events"], set(odd_data["products"]))
    per_session = defaultdict(lambda: [0, 0])
    for (sid, pid), q in cart_lines.items():
        per_session[sid][0] += 1
        per_session[sid][1] += odd_data["products"][pid]["price"] * q
    expected = defaultdict(lambda: [0, 0, 0])
    for sid, (uid, _) in state.items():
        if uid is not None:
            e = expected[uid]
            e[0] += 1
            e[1] += per_session[sid][0]
            e[2] += per_session[sid][1]
    got = {r["user_id"]: [r["n_sessions"], r["n_items"], r["subtotal"]] for r in accounts.user_cart_values(spark, odd).collect()}
    assert got == dict(expected)


def test_checkout_reports(spark, odd, odd_data):
    events, products = odd_data["events"], odd_data["products"]
    cart_lines, checkouts = replay(events, set(products))
    audited = {r["seq"]: r for r in carts.audit_checkouts(spark, odd).collect()}
    assert {k: v["n_items"] for k, v in audited.items()} == checkouts

    daily = defaultdict(lambda: [0, 0, set()])
    for seq, r in audited.items():
        d = daily[utc_day(r["ts"])]
        if r["accepted"]:
            d[0] += 1
            d[2].add(r["session_id"])
        else:
            d[1] += 1
    got = {r["day"]: [r["accepted"], r["refused"], r["sessions_accepted"]] for r in carts.daily_checkout_conversion(spark, odd).collect()}
    assert got == {k: [a, b, len(c)] for k, (a, b, c) in daily.items()}

    last_change, last_accept = {}, {}
    for sid, seq, op, pid, q in events:
        if op != "checkout" and seq > last_change.get(sid, (-1, None))[0]:
            last_change[sid] = (seq, odd_data["ev_ts"][(seq, pid)])
    for seq, r in audited.items():
        if r["accepted"]:
            last_accept[r["session_id"]] = max(last_accept.get(r["session_id"], -1), seq)
    lines_of = defaultdict(list)
    for (sid, pid), q in cart_lines.items():
        lines_of[sid].append((pid, q))
    expected = {}
    for sid, lines in lines_of.items():
        if last_accept.get(sid, -1) < last_change[sid][0]:
            expected[sid] = (len(lines), sum(products[p]["price"] * q for p, q in lines), last_change[sid][1])
    got = {r["session_id"]: (r["n_items"], r["subtotal"], r["last_change_ts"]) for r in carts.abandoned_carts(spark, odd).collect()}
    assert got == expected


def test_cart_value_after_feed_merge(spark, odd, odd_data):
    merged = {r["id"]: r["price"] for r in catalog.merge_feed_prices(spark, odd).collect()}
    cart_lines, _ = replay(odd_data["events"], set(odd_data["products"]))
    before, after, n = defaultdict(int), defaultdict(int), defaultdict(int)
    for (sid, pid), q in cart_lines.items():
        n[sid] += 1
        before[sid] += odd_data["products"][pid]["price"] * q
        after[sid] += merged[pid] * q
    got = {r["session_id"]: tuple(r)[1:] for r in catalog.cart_value_after_feed_merge(spark, odd).collect()}
    assert set(got) == odd_data["shop_sessions"]
    for sid, row in got.items():
        assert row == (n[sid], before[sid], after[sid], after[sid] - before[sid])
