"""Readers for the store's tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def read_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def read_shop_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_requests")


def read_account_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_requests")


def read_catalog_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_feed")


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog files that each hold one object wrapping an entry array.

    Files are parsed in parallel, one task per file, with the declared entry
    schema; the result has one row per file with its path.
    """
    from pyspark.sql import functions as F

    return (
        spark.read.schema(schemas.CATALOG_FILE)
        .option("multiLine", True)
        .json(path)
        .withColumn("source", F.input_file_name())
    )
