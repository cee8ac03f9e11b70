"""The store's tables for one run of a job, read from a folder of Parquet files.

``Store`` reads the raw tables with their declared schemas, removes
re-delivered log rows, and builds the shared intermediate tables (cart
events, carts, sign-in judgments) once per run. Each intermediate is written
as a versioned table under the run's folder on shared storage and read back,
which cuts the lineage: a lost executor re-reads a committed table instead of
recomputing the whole log.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cart_events import decode_cart_requests, distinct_events
from basketry.operators.carts import replay_carts
from basketry.operators.scan import chunk_width
from basketry.session import new_run_folder
from basketry.sources import (
    distinct_requests,
    read_account_requests,
    read_catalog_feed,
    read_products,
    read_shop_requests,
    read_users,
    read_version,
    write_version,
)


class Store:
    """Lazily built tables of one run over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_folder = run_folder or new_run_folder(spark, "run")

    # -- raw tables -------------------------------------------------------
    def products(self) -> DataFrame:
        return read_products(self.spark, self.root)

    def users(self) -> DataFrame:
        return read_users(self.spark, self.root)

    def catalog_feed(self) -> DataFrame:
        return read_catalog_feed(self.spark, self.root)

    def raw_shop_requests(self) -> DataFrame:
        return read_shop_requests(self.spark, self.root)

    def raw_account_requests(self) -> DataFrame:
        return read_account_requests(self.spark, self.root)

    # -- clean logs -------------------------------------------------------
    def shop_requests(self) -> DataFrame:
        """The shop log with one row per request."""
        return distinct_requests(self.raw_shop_requests())

    def account_requests(self) -> DataFrame:
        """The account log with one row per request, known ops or not."""
        return distinct_requests(self.raw_account_requests())

    def account_ops(self, op: str) -> DataFrame:
        """Distinct account requests of one op."""
        raw = self.raw_account_requests().filter(F.col("op") == F.lit(op))
        return distinct_requests(raw)

    def shop_sessions(self) -> DataFrame:
        return self.raw_shop_requests().select("session_id").distinct()

    # -- shared intermediates --------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.run_folder}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of table ``name`` and read it back."""
        write_version(df, self.table_dir(name))
        return read_version(self.spark, self.table_dir(name))

    def logout_log(self) -> DataFrame:
        return self.account_ops("logout")

    def decode_events(self, name: str, wanted: Column | None = None) -> DataFrame:
        """Cart events of the requests that are ``wanted`` (all by default), written as table ``name``."""
        wanted = F.lit(True) if wanted is None else wanted
        cart = self.raw_shop_requests().filter(wanted).withColumn("shipping", F.col("form").getItem("shipping"))
        logouts = self.raw_account_requests().filter(wanted).withColumn("shipping", F.lit(None).cast("string"))
        return self.publish(name, distinct_events(decode_cart_requests(cart, logouts, keep=("shipping",))))

    @cached_property
    def _cart_events(self) -> DataFrame:
        return self.decode_events("cart_events")

    def cart_events(self) -> DataFrame:
        """Typed cart events of both logs with the shipping choice sent along, written once per run."""
        return self._cart_events

    @cached_property
    def seq_width(self) -> int:
        """Width of the seq chunks the cart jobs split long sessions and lines into."""
        return chunk_width(self.cart_events(), "seq")

    @cached_property
    def _carts(self) -> DataFrame:
        return self.publish("carts", replay_carts(self.cart_events(), self.products(), self.seq_width))

    def carts(self) -> DataFrame:
        """Final carts of all sessions, written once per run."""
        return self._carts
