"""Text helpers shared by the corpus jobs: words, code points, held-out folds."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import new_run_folder

#: A word is a run of letters and digits; everything else separates words.
WORD_BREAK = r"[^\p{L}\p{N}]+"


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, unless their Python path has it already."""
    package = Path(__file__).resolve().parents[1]
    context = spark.sparkContext
    if str(package.parent) in os.environ.get("PYTHONPATH", "").split(os.pathsep) or getattr(context, "_shared_package", False):
        return
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    context.addPyFile(archive)
    context._shared_package = True


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``root``, for functions of this package to work on."""
    share_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored_tables(spark: SparkSession, label: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a DataFrame under a name in a new folder of this run, and reads it back."""
    folder = new_run_folder(spark, label)

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return store


def small_letters(text: Column) -> Column:
    """A text with A to Z in lower case and all other characters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def whole_text(name: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Lower-case words of a text, in order; empty for a text without any."""
    return F.filter(F.split(F.lower(text), WORD_BREAK), lambda w: w != F.lit(""))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def fold(doc_id: str, parts: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % F.lit(parts)


def code_points(text: str) -> np.ndarray:
    """The code points of a text as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits of the result depend on all bits given."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
