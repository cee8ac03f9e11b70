"""Table readers, ingestion of the raw logs and versioned table writes."""

from basketry.sources.ingest import (
    KeyViolation,
    check_unique_key,
    clean_account_requests,
    clean_shop_requests,
    distinct_requests,
    routed_page,
)
from basketry.sources.tables import (
    read_account_requests,
    read_catalog_feed,
    read_catalog_json,
    read_products,
    read_shop_requests,
    read_table,
    read_users,
    table_path,
)
from basketry.sources.versions import committed_versions, latest_version, read_version, write_version

__all__ = [
    "KeyViolation",
    "check_unique_key",
    "clean_account_requests",
    "clean_shop_requests",
    "committed_versions",
    "distinct_requests",
    "latest_version",
    "read_account_requests",
    "read_catalog_feed",
    "read_catalog_json",
    "read_products",
    "read_shop_requests",
    "read_table",
    "read_users",
    "read_version",
    "routed_page",
    "table_path",
    "write_version",
]
