"""basketry: storefront data jobs on Spark.

Catalog listing and paging, shopping-cart rebuilds and pricing from raw
request logs, checkout audits, account changes applied in bulk, catalog feed
imports, traffic reports and streaming versions of the cart and identity
jobs. Every job is a function from DataFrames to DataFrames; the ``plans``
package wires them to tables on storage.
"""

__all__ = ["schemas", "session"]
