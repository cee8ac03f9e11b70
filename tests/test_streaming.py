import functools
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.functions import hour_start
from basketry.operators.cart_events import decode_cart_requests
from basketry.plans import accounts, carts
from basketry.plans.store import Store
from basketry.sources import distinct_requests
from basketry.streaming import jobs

PIECES = 4


def split_logs(source: str, dest: str, upto: int) -> None:
    """Lay the tables out with each log as a folder of its first ``upto`` pieces."""
    for name in ("products", "users"):
        if not os.path.exists(os.path.join(dest, f"{name}.parquet")):
            shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    for name in ("shop_requests", "account_requests"):
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        folder = os.path.join(dest, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        size = -(-table.num_rows // PIECES)
        for i in range(upto):
            path = os.path.join(folder, f"part-{i:05d}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(i * size, size), path)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def restarted(odd):
    """Run a stream job on half of the logs, then resume it on all of them."""
    root = tempfile.mkdtemp(prefix="run-stream-")

    def run(spark, job):
        folder = tempfile.mkdtemp(prefix="run-stream-job-", dir=root)
        split_logs(odd, root, PIECES // 2)
        job(spark, root, folder)
        split_logs(odd, root, PIECES)
        return job(spark, root, folder)

    return run


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_decode_writes_each_event_once(spark, odd, restarted):
    got = restarted(spark, jobs.stream_decode_cart_requests)
    assert as_set(got) == as_set(carts.decode_cart_requests(spark, odd))


def test_stream_carts_equal_replay(spark, odd, restarted):
    got = restarted(spark, jobs.stream_carts)
    s = Store(spark, odd)
    expected = {(r["session_id"], r["product_id"]): r["quantity"] for r in s.carts().collect()}
    lines = {}
    for r in got.collect():
        assert list(r["product_ids"]) == sorted(r["product_ids"])
        assert r["n_items"] == len(r["product_ids"])
        for p, q in zip(r["product_ids"], r["quantities"]):
            lines[(r["session_id"], p)] = q
    assert lines == expected
    last = {r["session_id"]: r["last_seq"] for r in s.cart_events().groupBy("session_id").agg(F.max("seq").alias("last_seq")).collect()}
    assert {r["session_id"]: r["last_seq"] for r in got.collect()} == last


def test_stream_subtotals_equal_batch_values(spark, odd, restarted):
    got = {r["session_id"]: (r["n_items"], r["subtotal"]) for r in restarted(spark, jobs.stream_cart_subtotals).collect()}
    batch = {r["session_id"]: (r["n_items"], r["subtotal"]) for r in carts.session_cart_value(spark, odd).collect()}
    # Sessions whose only cart events are logouts have no shop requests; their cart is empty.
    assert got == {k: batch.get(k, (0, 0)) for k in got}


def test_stream_checkouts_equal_batch_audit(spark, odd, restarted):
    got = as_set(restarted(spark, jobs.stream_checkout_attempts))
    assert got == as_set(carts.audit_checkouts(spark, odd))


def test_stream_identities_equal_rebuild(spark, odd, restarted):
    got = as_set(restarted(spark, jobs.stream_session_identities))
    assert got == as_set(accounts.rebuild_session_identities(spark, odd))


def test_stream_signin_audit_equals_batch(spark, odd, restarted):
    got = as_set(restarted(spark, jobs.stream_signin_audit))
    assert got == as_set(accounts.audit_signins(spark, odd))


def test_stream_hourly_activity_applies_the_lateness_rule(spark, odd, restarted):
    got = as_set(restarted(spark, jobs.stream_hourly_cart_activity))
    s = Store(spark, odd)
    shop = distinct_requests(s.raw_shop_requests())
    events = decode_cart_requests(shop, s.logout_log(), keep=("received_at",))
    expected = (
        events.withColumn("window_start", hour_start("ts"))
        .filter(F.col("received_at") <= F.col("window_start") + F.expr("INTERVAL 2 HOURS"))
        .groupBy("window_start", "op")
        .agg(F.count("*").alias("events"))
    )
    assert got == as_set(expected)


@pytest.mark.parametrize("job", ["stream_carts", "stream_checkout_attempts"])
def test_compacted_event_history_gives_the_same_answers(spark, odd, restarted, job):
    # Compact every two versions of a level, so later batches read several tiers.
    compacting = functools.partial(getattr(jobs, job), compact_every=2)
    got = as_set(restarted(spark, compacting))
    expected = carts.audit_checkouts(spark, odd) if job == "stream_checkout_attempts" else None
    if expected is not None:
        assert got == as_set(expected)
    else:
        lines = {}
        for r in got:
            for p, q in zip(r[2], r[3]):
                lines[(r[0], p)] = q
        assert lines == {(r["session_id"], r["product_id"]): r["quantity"] for r in Store(spark, odd).carts().collect()}


@pytest.mark.parametrize("job", ["stream_carts", "stream_checkout_attempts"])
def test_rederived_streams_over_empty_logs_are_empty(spark, odd, job):
    root = tempfile.mkdtemp(prefix="run-stream-empty-")
    split_logs(odd, root, 0)
    got = getattr(jobs, job)(spark, root, tempfile.mkdtemp(prefix="run-stream-job-", dir=root))
    assert got.count() == 0
    assert got.columns == (
        ["session_id", "last_seq", "product_ids", "quantities", "n_items"]
        if job == "stream_carts"
        else ["session_id", "seq", "ts", "n_items", "accepted"]
    )


@pytest.mark.parametrize(("batch_bytes", "batches"), [(1, PIECES), (1 << 30, 1)])
def test_micro_batches_follow_the_size_of_a_log(spark, odd, monkeypatch, batch_bytes, batches):
    monkeypatch.setattr(jobs, "BATCH_BYTES", batch_bytes)
    root = tempfile.mkdtemp(prefix="run-stream-size-")
    split_logs(odd, root, PIECES)
    folder = tempfile.mkdtemp(prefix="run-stream-job-", dir=root)
    got = jobs.stream_decode_cart_requests(spark, root, folder)
    assert as_set(got) == as_set(carts.decode_cart_requests(spark, odd))
    assert len([n for n in os.listdir(f"{folder}/_checkpoint/commits") if n.isdigit()]) == batches


def test_only_streams_that_forget_requests_take_a_long_log_in_parts(spark, odd, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", None)
    monkeypatch.setattr(jobs, "FORGETFUL_BATCH_BYTES", 1)
    root = tempfile.mkdtemp(prefix="run-stream-parts-")
    split_logs(odd, root, PIECES)

    def batches(job):
        folder = tempfile.mkdtemp(prefix="run-stream-job-", dir=root)
        job(spark, root, folder)
        return len([n for n in os.listdir(f"{folder}/_checkpoint/commits") if n.isdigit()])

    assert batches(jobs.stream_decode_cart_requests) == 1
    assert batches(jobs.stream_signin_bursts) >= PIECES
