"""Versioned tables on plain Parquet.

A table is a folder of numbered versions. A writer never touches a version
that exists: it writes the next number into a fresh attempt folder, and the
attempt counts once Spark's commit has written its ``_SUCCESS`` marker. A
rerun after a failed attempt writes the same version number again, so jobs
are safe to retry, and readers never see a half-written version. Nothing is
ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6,})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _committed_attempt(spark: SparkSession, version_dir: str) -> str | None:
    for name in sorted(_children(spark, version_dir)):
        fs, p = _fs(spark, f"{version_dir}/{name}/_SUCCESS")
        if fs.exists(p):
            return f"{version_dir}/{name}"
    return None


def committed_versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Committed version numbers of a table, with the folder holding each."""
    out = {}
    for name in _children(spark, table_dir):
        m = _VERSION.match(name)
        if m:
            attempt = _committed_attempt(spark, f"{table_dir}/{name}")
            if attempt:
                out[int(m.group(1))] = attempt
    return out


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder`` (empty when it is missing)."""
    return _children(spark, folder)


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    n = max(versions)
    return n, versions[n]


def write_version(
    df: DataFrame, table_dir: str, version: int | None = None, partition_by: tuple[str, ...] = ()
) -> tuple[int, str]:
    """Write ``df`` as a new version of the table and return (number, folder).

    Without a number the next one after the latest committed version is used.
    Writing a number that is already committed is refused. ``partition_by``
    lays the version out in folders by those columns, for pruning on read.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, table_dir)
    if version is None:
        version = max(versions, default=0) + 1
    if version in versions:
        raise ValueError(f"version {version} of {table_dir} is already committed")
    folder = f"{table_dir}/v{version:06d}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    return version, folder


def read_version(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """Read a committed version, the latest when no number is given."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    n = max(versions) if version is None else version
    return spark.read.parquet(versions[n])
