"""Stock, sales levels and sign-in bursts against plain models. The sign-ins are made up for the test."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from basketry import schemas
from basketry.plans.store import Store
from basketry.streaming import jobs


@pytest.fixture(scope="module")
def shop(spark, odd):
    """The products, and each order's day and lines in sequence."""
    s = Store(spark, odd)
    products = {r["id"]: r for r in s.products().collect()}
    held, ordered = defaultdict(dict), []
    # A checkout comes after the other changes of its request.
    for e in sorted(s.cart_events().collect(), key=lambda e: (e["seq"], e["op"] == "checkout")):
        cart, product, quantity = held[e["session_id"]], e["product_id"], e["quantity"] or 0
        if e["op"] == "add" and product in products and quantity > 0:
            cart[product] = cart.get(product, 0) + quantity
        elif e["op"] == "set" and product in cart and quantity > 0:
            cart[product] = quantity
        elif e["op"] == "remove":
            cart.pop(product, None)
        elif e["op"] == "clear":
            cart.clear()
        elif e["op"] == "checkout" and cart:
            ordered.append((e["seq"], e["session_id"], e["ts"].astimezone(dt.timezone.utc).date(), dict(cart)))
    return products, ordered


def test_signin_bursts_survive_a_restart_and_forget_old_hours(spark):
    rng, start = random.Random(41), dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    root, rows = tempfile.mkdtemp(prefix="run-bursts-"), []
    for seq in range(1500):
        ts = start + dt.timedelta(seconds=rng.randrange(3 * 86_400))
        late = rng.choice([0, 5, 1800, 5400, 7190, 40_000])
        row = dict(session_id=rng.randrange(4), seq=seq, ts=ts, received_at=ts + dt.timedelta(seconds=late), op="signin", email=rng.choice(["a@x", "A@x", "b@x", None]), password_digest=rng.choice("pq"))
        rows += [row] * rng.choice([1, 1, 2])
    rows.sort(key=lambda r: r["received_at"])
    users = [(1, "n", "A@X", "p", 1, None, None), (2, "n", "b@x", "p", 0, None, None)]
    spark.createDataFrame(users, schemas.USERS).write.parquet(f"{root}/users.parquet")
    os.mkdir(f"{root}/account_requests.parquet")
    names, folder = [f.name for f in schemas.ACCOUNT_REQUESTS], tempfile.mkdtemp(prefix="run-bursts-job-")
    for part in range(4):
        table = spark.createDataFrame([[r.get(n) for n in names] for r in rows[part * len(rows) // 4 : (part + 1) * len(rows) // 4]], schemas.ACCOUNT_REQUESTS)
        table.coalesce(1).write.mode("append").parquet(f"{root}/account_requests.parquet")
        found = jobs.stream_signin_bursts(spark, root, folder, 3)

    want = defaultdict(list)
    for r in {r["seq"]: r for r in rows}.values():
        address = r["email"] and r["email"].lower()
        if (address, r["password_digest"]) != ("a@x", "p"):
            first = int(r["ts"].timestamp()) // 600 * 600
            for begin in range(first - 3000, first + 1, 600):
                if r["received_at"].timestamp() <= begin + 7200:
                    want[r["session_id"], begin].append(address)
    want = {k: (len(v), len({a for a in v if a})) for k, v in want.items() if len(v) >= 3}
    assert {(r.session_id, int(r.window_start.timestamp())): (r.refused, r.emails) for r in found.collect()} == want

    signins = jobs.read_log_stream(spark, f"{root}/account_requests.parquet", schemas.ACCOUNT_REQUESTS)
    counts = jobs.refused_by_window(signins, spark.createDataFrame(users, schemas.USERS))
    query = counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", tempfile.mkdtemp(prefix="run-bursts-state-")).trigger(availableNow=True).start()
    query.awaitTermination()
    kept = [operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]]
    assert max(kept) < len(want) / 4
