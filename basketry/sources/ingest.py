"""Raw logs and snapshots into clean tables.

Request logs may deliver a row more than once; copies share their ``seq``
and are identical, so one row per ``seq`` is kept. Snapshots are checked on
their key before anything is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import utc_date
from basketry.schemas import ACCOUNT_OPS


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request ``seq``; re-delivered copies are dropped."""
    return log.dropDuplicates(["seq"])


def routed_page(query: str = "query") -> F.Column:
    """The page a shop request is routed to: ``query['page']`` or ``home``."""
    return F.coalesce(F.col(query).getItem("page"), F.lit("home"))


def clean_shop_requests(shop_requests: DataFrame) -> DataFrame:
    """The shop log without copies, with its routed page and UTC day."""
    return (
        distinct_requests(shop_requests)
        .withColumn("page", routed_page())
        .withColumn("day", utc_date("ts"))
    )


def valid_account_op() -> F.Column:
    return F.coalesce(F.col("op").isin(*ACCOUNT_OPS), F.lit(False))


def clean_account_requests(account_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the account log, without copies, into known ops and quarantine."""
    distinct = distinct_requests(account_requests)
    return distinct.filter(valid_account_op()), distinct.filter(~valid_account_op())


class KeyViolation(ValueError):
    """A snapshot's key column holds nulls or repeats."""


def check_unique_key(df: DataFrame, key: str) -> None:
    """Fail when ``key`` is null or repeated anywhere in ``df``."""
    stats = df.agg(
        F.count(F.when(F.col(key).isNull(), 1)).alias("nulls"),
        (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("repeats"),
    ).first()
    if stats["nulls"] or stats["repeats"]:
        raise KeyViolation(f"{key}: {stats['nulls']} null and {stats['repeats']} repeated values")
