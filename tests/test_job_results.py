"""Values of cart and ingestion jobs against plain Python, and jobs with parameters."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import ceil

import pytest

from basketry.__main__ import job_settings
from basketry.operators import carts as cart_operators
from basketry.plans import carts, catalog, traffic
from basketry.plans.store import Store
from basketry.schemas import ACCOUNT_OPS
from basketry.sources.ingest import KeyViolation, check_unique_key


@pytest.fixture(scope="module")
def lines(spark, odd):
    return [tuple(r) for r in carts.replay_carts(spark, odd).select("session_id", "product_id", "quantity").collect()]


@pytest.fixture(scope="module")
def products(spark, odd):
    return {r["id"]: r for r in Store(spark, odd).products().collect()}


def test_priced_lines_and_totals(spark, odd, lines, products):
    priced = {
        (s, p, q, products[p]["name"], products[p]["img"], products[p]["price"], products[p]["price"] * q)
        for s, p, q in lines
        if p in products
    }
    columns = ["session_id", "product_id", "quantity", "name", "img", "price", "line_total"]
    found = [tuple(r) for r in carts.priced_cart_lines(spark, odd).select(*columns).collect()]
    assert len(found) == len(priced) > 0 and set(found) == priced

    units, value = defaultdict(int), defaultdict(Decimal)
    for s, p, q in lines:
        units[s] += q
        value[s] += products[p]["price"] * q if p in products else 0
    totals = {r["session_id"]: (r["total_quantity"], r["subtotal"], r["discounted"]) for r in carts.cart_totals(spark, odd).collect()}
    half = lambda x: (x / 2).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert totals == {s: (units[s], value[s], half(value[s])) for s in units}


def test_value_quantiles_lie_near_their_rank(spark, odd):
    values = sorted(r["subtotal"] for r in carts.session_cart_value(spark, odd).filter("n_items > 0").collect())
    found = {r["q"]: r["subtotal"] for r in traffic.approx_cart_value_quantiles(spark, odd).collect()}
    assert set(found) == {0.5, 0.9, 0.99}
    for q, value in found.items():
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert min(abs(rank - ceil(q * len(values))) for rank in ranks) <= 0.01 * len(values) + 1


def test_account_requests_of_unknown_kind_are_set_aside(spark, odd, monkeypatch):
    written = {}
    publish = Store.publish
    monkeypatch.setattr(Store, "publish", lambda self, name, df: written.setdefault(name, publish(self, name, df)))
    catalog.ingest_account_requests(spark, odd)
    raw = {r["seq"]: r["op"] for r in Store(spark, odd).raw_account_requests().select("seq", "op").collect()}
    for name, known in (("account_requests_clean", True), ("account_requests_quarantine", False)):
        seqs = [r["seq"] for r in written[name].select("seq").collect()]
        assert sorted(seqs) == sorted(s for s, op in raw.items() if (op in ACCOUNT_OPS) == known)


@pytest.mark.parametrize("ids", [[1, 2, None], [1, 2, 2]])
def test_snapshots_with_bad_keys_are_refused(spark, ids):
    with pytest.raises(KeyViolation):
        check_unique_key(spark.createDataFrame([(i,) for i in ids], "id long"), "id")


def test_pages_can_be_asked_for(spark, odd):
    pages = [[r["id"] for r in catalog.catalog_page(spark, odd, page=n).collect()] for n in (1, 2)]
    assert len(pages[0]) == len(pages[1]) == 4 and not set(pages[0]) & set(pages[1])


def test_settings_take_the_type_of_the_default():
    assert job_settings(catalog.catalog_page, ["page=5"]) == {"page": 5}
    assert job_settings(carts.carts_as_of, ["instant=2026-02-01"]) == {"instant": dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)}
    with pytest.raises(ValueError, match="it has: page"):
        job_settings(catalog.catalog_page, ["size=5"])


def test_cart_changes_go_on_after_a_stop(spark, odd, lines, tmp_path, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(cart_operators, "apply_cart_changes", stop)
        with pytest.raises(KeyboardInterrupt):
            carts.apply_cart_changes(spark, odd, tables=str(tmp_path))
    kept = sorted(tmp_path.rglob("v000001/*/*.parquet"))
    first = carts.apply_cart_changes(spark, odd, tables=str(tmp_path))
    assert sorted(tuple(r) for r in first.select("session_id", "product_id", "quantity").collect()) == sorted(lines)
    assert kept and kept == sorted(tmp_path.rglob("v000001/*/*.parquet"))
    monkeypatch.setattr(cart_operators, "apply_cart_changes", stop)
    again = carts.apply_cart_changes(spark, odd, tables=str(tmp_path))
    assert sorted(again.inputFiles()) == sorted(first.inputFiles())
