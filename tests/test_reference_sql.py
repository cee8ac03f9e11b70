import datetime as dt
import decimal

import duckdb
import pytest

from basketry.plans import accounts, catalog, sql, traffic

TABLES = ["products", "users", "shop_requests", "account_requests", "catalog_feed"]

CASES = {
    "count_products": (catalog.count_products, sql.COUNT_PRODUCTS),
    "product_cards": (catalog.product_cards, sql.PRODUCT_CARDS),
    "recent_products": (catalog.recent_products, sql.RECENT_PRODUCTS),
    "catalog_page": (catalog.catalog_page, sql.CATALOG_PAGE_3),
    "export_catalog_pages": (catalog.export_catalog_pages, sql.CATALOG_PAGES),
    "duplicate_delivery_report": (traffic.duplicate_delivery_report, sql.DUPLICATE_DELIVERY),
    "hourly_request_volume": (traffic.hourly_request_volume, sql.HOURLY_REQUEST_VOLUME),
    "late_arrival_report": (traffic.late_arrival_report, sql.LATE_ARRIVALS),
    "duplicate_user_emails": (accounts.duplicate_user_emails, sql.DUPLICATE_USER_EMAILS),
    "shared_verification_tokens": (accounts.shared_verification_tokens, sql.SHARED_TOKENS),
    "audit_signins": (accounts.audit_signins, sql.SIGNIN_JUDGMENTS),
    "resolve_reset_requests": (accounts.resolve_reset_requests, sql.RESET_REQUESTS_RESOLVED),
    "verify_accounts": (accounts.verify_accounts, sql.USERS_AFTER_VERIFICATION),
    "process_password_resets": (accounts.process_password_resets, sql.USERS_AFTER_RESETS),
    "import_catalog_feed": (catalog.import_catalog_feed, sql.FEED_ENTRIES),
    "merge_feed_prices": (catalog.merge_feed_prices, sql.PRODUCTS_AFTER_FEED_MERGE),
    "feed_price_drift": (catalog.feed_price_drift, sql.FEED_PRICE_DRIFT),
    "duplicate_feeds": (catalog.duplicate_feeds, sql.DUPLICATE_FEEDS),
    "lookup_products": (catalog.lookup_products, sql.LOOKUP_PRODUCTS),
    "rejected_add_summary": (traffic.rejected_add_summary, sql.REJECTED_ADDS),
    "signin_refusal_reasons": (accounts.signin_refusal_reasons, sql.SIGNIN_REFUSAL_REASONS),
    "failed_signin_sessions": (accounts.failed_signin_sessions, sql.FAILED_SIGNIN_SESSIONS),
    "feed_quality_report": (catalog.feed_quality_report, sql.FEED_QUALITY),
    "catalog_price_by_category": (catalog.catalog_price_by_category, sql.CATALOG_PRICE_BY_CATEGORY),
    "register_signups": (accounts.register_signups, sql.USERS_AFTER_SIGNUPS),
    "repeated_signup_attempts": (accounts.repeated_signup_attempts, sql.REPEATED_SIGNUP_ATTEMPTS),
    "apply_profile_edits": (accounts.apply_profile_edits, sql.USERS_AFTER_PROFILE_EDITS),
    "load_products": (catalog.load_products, sql.PRODUCTS_AS_LOADED),
    "load_users": (catalog.load_users, sql.USERS_AS_LOADED),
    "ingest_account_requests": (catalog.ingest_account_requests, sql.CLEAN_ACCOUNT_REQUESTS),
    "ingest_shop_requests": (catalog.ingest_shop_requests, sql.CLEAN_SHOP_REQUESTS),
}


def normalise(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def rows_of(values):
    return sorted((tuple(normalise(x) for x in r) for r in values), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(request):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, duck, request, which, name):
    root = request.getfixturevalue(which)
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    job, statement = CASES[name]
    got = job(spark, root)
    expected = duck.execute(statement)
    expected_cols = [d[0] for d in expected.description]
    assert got.columns == expected_cols
    assert rows_of(got.collect()) == rows_of(expected.fetchall())
