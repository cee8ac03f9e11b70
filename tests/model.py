"""A sequential model of the shop's cart rules, one request at a time.

Used as the brute-force reference for the distributed cart jobs.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", re.ASCII)
CANONICAL = re.compile(r"^(0|-?[1-9][0-9]*)$", re.ASCII)
QUANTITY_FIELD = re.compile(r"^quantity-(0|-?[1-9][0-9]*)$", re.ASCII)

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _value(text):
    if text is None or not NUMERIC.match(text):
        return None
    return float(text.strip(" \t\n\x0b\x0c\r"))


def _to_long(v):
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    t = math.trunc(v)
    return t if LONG_MIN <= t <= LONG_MAX else None


def _canonical(text):
    if text is None or not CANONICAL.match(text):
        return None
    v = int(text)
    return v if LONG_MIN <= v <= LONG_MAX else None


def decode_request(seq, query, form):
    """Cart events (op, seq, product_id, quantity) of one cart-page request."""
    query, form = dict(query or {}), dict(form or {})
    pid, qty = form.get("product_id"), form.get("quantity")
    if _value(pid) is not None and _value(qty) is not None:
        v = _value(pid)
        whole = _to_long(v) if not math.isinf(v) and v == math.floor(v) else None
        return [("add", 2 * seq + 1, whole, _to_long(_value(qty)))]
    out = []
    if query.get("remove") is not None and CANONICAL.match(query["remove"]):
        out.append(("remove", 2 * seq, _canonical(query["remove"]), None))
    if "update" in form:
        for k, v in form.items():
            if QUANTITY_FIELD.match(k) and _value(v) is not None:
                out.append(("set", 2 * seq + 1, _canonical(k[len("quantity-"):]), _to_long(_value(v))))
    elif "placeorder" in form:
        out.append(("checkout", 2 * seq + 1, None, None))
    return out


def replay(events, product_ids):
    """Final carts and checkout judgments from (session, seq, op, pid, qty) rows."""
    by_session = defaultdict(list)
    for e in events:
        by_session[e[0]].append(e)
    carts, checkouts = {}, {}
    for session, evs in by_session.items():
        cart = {}
        for _, seq, op, pid, qty in sorted(evs, key=lambda e: e[1]):
            if op == "add":
                if pid is not None and pid in product_ids and qty is not None and qty > 0:
                    cart[pid] = cart.get(pid, 0) + qty
            elif op == "set":
                if pid in cart and qty is not None and qty > 0:
                    cart[pid] = qty
            elif op == "remove":
                cart.pop(pid, None)
            elif op == "clear":
                cart = {}
            elif op == "checkout":
                checkouts[seq] = len(cart)
        for pid, qty in cart.items():
            carts[(session, pid)] = qty
    return carts, checkouts


MAX_PHOTO = 5_242_880


def _usable(token):
    return token if token not in (None, "") else None


def _lower(s):
    return None if s is None else s.lower()


def replay_accounts(users, requests):
    """Apply account requests one at a time in seq order to a users list.

    ``users`` are dicts with the users columns; ``requests`` dicts with the
    account request columns. Returns (final users by id, sign-up outcomes).
    """
    table = {u["id"]: dict(u) for u in users}
    outcomes = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        op = r["op"]
        mismatch = r["password_digest"] is None or r["confirm_digest"] is None or r["password_digest"] != r["confirm_digest"]
        if op == "signup":
            key = _lower(r["email"])
            if mismatch:
                outcomes[r["seq"]] = "password_mismatch"
            elif key is not None and any(_lower(u["email"]) == key for u in table.values()):
                outcomes[r["seq"]] = "email_exists"
            else:
                outcomes[r["seq"]] = "created"
                table[r["seq"]] = dict(id=r["seq"], full_name=r["full_name"], email=r["email"],
                                       password_digest=r["password_digest"], status=0, token=r["token"], photo=None)
        elif op == "verify":
            tok = _usable(r["token"])
            for u in table.values():
                if tok is not None and u["token"] == tok:
                    u["status"] = 1
        elif op == "reset":
            tok = _usable(r["token"])
            if not mismatch and tok is not None:
                for u in table.values():
                    if u["token"] == tok:
                        u["password_digest"] = r["password_digest"]
        elif op == "profile":
            size = r["photo_size"] or 0
            if not mismatch and size <= MAX_PHOTO and r["user_id"] in table:
                u = table[r["user_id"]]
                u["full_name"] = r["full_name"]
                u["password_digest"] = r["password_digest"]
                u["photo"] = f"{r['seq']}_{r['photo_name'] or ''}"
    return table, outcomes


def session_users(users, requests):
    """Signed-in user per session after the log, judged against ``users``."""
    state = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["op"] == "signin":
            key, pd = _lower(r["email"]), r["password_digest"]
            ids = [u["id"] for u in users if key is not None and pd is not None and _lower(u["email"]) == key
                   and u["password_digest"] == pd and u["status"] == 1]
            if ids:
                state[r["session_id"]] = (min(ids), r["seq"])
        elif r["op"] == "verify":
            tok = _usable(r["token"])
            ids = [u["id"] for u in users if tok is not None and u["token"] == tok]
            state[r["session_id"]] = (min(ids) if ids else None, r["seq"])
        elif r["op"] == "logout":
            state[r["session_id"]] = (None, r["seq"])
    return state


def line_intervals(events, product_ids):
    """Presence intervals of every cart line, replaying one event at a time.

    Rows: (session, product, opened, closed, closed_by, adds, units, sets, quantity).
    """
    by_session = defaultdict(list)
    for e in events:
        by_session[e[0]].append(e)
    out = []
    for session, evs in by_session.items():
        open_lines = {}

        def close(pid, seq, how):
            iv = open_lines.pop(pid)
            out.append((session, pid, iv["opened"], seq, how, iv["adds"], iv["units"], iv["sets"], iv["q"]))

        for _, seq, op, pid, qty in sorted(evs, key=lambda e: e[1]):
            if op == "add":
                if pid is not None and pid in product_ids and qty is not None and qty > 0:
                    iv = open_lines.setdefault(pid, dict(opened=seq, adds=0, units=0, sets=0, q=0))
                    iv["adds"] += 1
                    iv["units"] += qty
                    iv["q"] += qty
            elif op == "set":
                if pid in open_lines and qty is not None and qty > 0:
                    open_lines[pid]["sets"] += 1
                    open_lines[pid]["q"] = qty
            elif op == "remove":
                if pid in open_lines:
                    close(pid, seq, "remove")
            elif op == "clear":
                for p in list(open_lines):
                    close(p, seq, "clear")
        for p in list(open_lines):
            close(p, None, None)
    return out
