"""Sequences of pages that many ordering sessions follow.

Frequent paths grow by one page at a time, as in PrefixSpan. A session that
follows a path is kept as the place where it first completes it, and a table
of steps tells where each page comes next from there. Every session is thus
one row per path, however long its trail is and however often it follows it.
These rows are stored and shuffled for every page that paths grow by, so they
are kept short: a path is written with one character per page, and a step is
an array of places, one per page.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.scan import ROWS_PER_CHUNK, running_aggregates
from basketry.session import durable


def session_trails(requests: DataFrame, ordered: DataFrame) -> DataFrame:
    """(session_id, seq, page, ordering): every session's requests up to its first order, or all without one.

    ``requests`` holds (session_id, seq, page) once each, ``ordered`` the
    (session_id, seq) of every request that placed an order.
    """
    first = ordered.groupBy("session_id").agg(F.min("seq").alias("_ordered"))
    trails = requests.join(first, "session_id", "left").filter(F.col("_ordered").isNull() | (F.col("seq") <= F.col("_ordered")))
    return trails.select("session_id", "seq", "page", F.col("_ordered").isNotNull().alias("ordering"))


def next_steps(trails: DataFrame, pages: list[str], width: int) -> DataFrame:
    """(session_id, at, steps): for each request of a trail, where each of ``pages``, in this order, comes next after it (null: nowhere)."""
    # Scanned backwards, the latest value seen is the next one.
    rows = trails.select("session_id", F.col("seq").alias("at"), (-F.col("seq")).alias("_back"), "page")
    marks = {f"_page{i}": F.when(F.col("page") == page, F.col("_back")) for i, page in enumerate(pages)}
    specs = [(mark, f"_next{i}", "max") for i, mark in enumerate(marks)]
    rows = running_aggregates(rows.withColumns(marks), ["session_id"], "_back", specs, inclusive=False, width=width)
    steps = F.array(*[-F.col(f"_next{i}") for i in range(len(pages))])
    return rows.select("session_id", "at", steps.alias("steps"))


def _followed(state: DataFrame, least: int) -> DataFrame:
    counts = state.groupBy("path").agg(
        F.count(F.when(F.col("ordering"), 1)).alias("ordering_sessions"), F.count(F.when(~F.col("ordering"), 1)).alias("other_sessions")
    )
    return counts.filter(F.col("ordering_sessions") >= least).transform(durable)


def frequent_paths(trails: DataFrame, min_share: Fraction, least: int, width: int) -> DataFrame:
    """(path, ordering_sessions, other_sessions): every path that enough ordering sessions follow.

    A path is followed when its pages occur in this order, with or without
    others in between. It counts from ``least`` ordering sessions and
    ``min_share`` of them on, compared exactly. Paths may have any length.
    """
    # Places count a session's requests, which takes far less space than their sequence numbers.
    counted = running_aggregates(trails.withColumn("_one", F.lit(1)), ["session_id"], "seq", [("_one", "_place", "sum")], width=width)
    trails = counted.select("session_id", F.col("_place").cast("int").alias("seq"), "page", "ordering").transform(durable)
    width = min(width, ROWS_PER_CHUNK)
    total = trails.filter("ordering").select("session_id").distinct().count()
    least = max(least, -(-total * min_share.numerator // min_share.denominator))
    state = trails.groupBy("session_id", "ordering", F.col("page").alias("path")).agg(F.min("seq").alias("at")).transform(durable)
    single = _followed(state, least)
    # Each of these pages is on the trails of a fixed share of the sessions, so there are few.
    pages = sorted(row["path"] for row in single.collect())
    if not pages:
        return single.withColumn("path", F.array("path"))
    names, letters = F.array(*map(F.lit, pages)), F.array(*[F.lit(chr(i + 1)) for i in range(len(pages))])
    letter = lambda place: F.element_at(letters, place.cast("int"))
    shortened = letter(F.array_position(names, F.col("path"))).alias("path")
    state = state.filter(F.col("path").isin(pages)).select("session_id", "ordering", shortened, "at")
    found = [single.withColumn("path", shortened)]
    steps = next_steps(trails.filter(F.col("page").isin(pages)), pages, width).transform(durable)
    while not found[-1].isEmpty():
        known = state.join(found[-1].select("path"), "path", "left_semi").join(steps, ["session_id", "at"])
        grown = known.select("session_id", "ordering", "path", F.posexplode("steps").alias("_page", "at")).filter("at is not null")
        state = grown.select("session_id", "ordering", F.concat("path", letter(F.col("_page") + 1)).alias("path"), "at")
        state = state.transform(durable)
        found.append(_followed(state, least))
    written = F.transform(F.split("path", ""), lambda c: F.element_at(names, F.ascii(c)))
    return reduce(DataFrame.unionByName, found).withColumn("path", written)
