"""Running aggregates over long ordered groups, split into bounded chunks.

A window over ``partitionBy(session_id)`` sends each session to one task; a
crawler session with a large share of all rows would then be a single huge
task. These helpers cut every group into chunks of consecutive order values,
aggregate each chunk (with map-side partial aggregation), carry the totals of
all earlier chunks in a small per-group table, and finish with a window over
``(group, chunk)``, which holds at most one chunk of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import durable

#: Rows of a group that one task scans, about.
ROWS_PER_CHUNK = 1_000_000

_CHUNK = "_chunk"
_CARRY = "_carry"
_TOTAL = "_total"


def chunk_width(df: DataFrame, order_col: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> int:
    """A chunk width in order units that holds about ``rows_per_chunk`` rows.

    Derived from the spread and count of the order column (one small
    aggregate), so the same code serves any scale.
    """
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(order_col).alias("n")).first()
    if not stats["n"]:
        return 1
    spread = int(stats["hi"]) - int(stats["lo"]) + 1
    return min(max(1, math.ceil(spread * rows_per_chunk / int(stats["n"]))), 1 << 62)


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return F.greatest(a, b)


def _agg(how: str, c: Column) -> Column:
    return F.sum(c) if how == "sum" else F.max(c)


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    how: str = "sum",
    inclusive: bool = True,
    width: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the running sum or max of ``value_col`` per group.

    The running value covers rows of the same group whose ``order_col`` is
    smaller (and equal too, when ``inclusive``). ``order_col`` must be an
    integer column. ``width`` is the chunk width in order units; by default
    it is derived from the data.
    """
    return running_aggregates(df, keys, order_col, [(value_col, out_col, how)], inclusive, width)


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    specs: list[tuple[str, str, str]],
    inclusive: bool = True,
    width: int | None = None,
) -> DataFrame:
    """Several running aggregates in one pass: ``specs`` holds (value_col, out_col, how).

    One chunk summary, one carry window and one join serve every value, so
    chaining many running values does not repeat the input plan.
    """
    for _, _, how in specs:
        if how not in ("sum", "max"):
            raise ValueError("how must be 'sum' or 'max'")
    if width is None:
        width = chunk_width(df, order_col)
    chunked = df.withColumn(_CHUNK, F.expr(f"`{order_col}` div {int(width)}"))
    totals = chunked.groupBy(*keys, _CHUNK).agg(
        *[_agg(how, F.col(value)).alias(f"{_TOTAL}{i}") for i, (value, _, how) in enumerate(specs)]
    )
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        _CHUNK,
        *[_agg(how, F.col(f"{_TOTAL}{i}")).over(earlier).alias(f"{_CARRY}{i}") for i, (_, _, how) in enumerate(specs)],
    )
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, _CHUNK).orderBy(order_col).rangeBetween(Window.unboundedPreceding, end)
    joined = chunked.join(carry, [*keys, _CHUNK], "inner")
    running = [
        _combine(how, F.col(f"{_CARRY}{i}"), _agg(how, F.col(value)).over(within)).alias(out)
        for i, (value, out, how) in enumerate(specs)
    ]
    outs = {out for _, out, _ in specs}
    return joined.select(*[c for c in df.columns if c not in outs], *running)


def positions(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add every row's 1-based ``position`` in a global order, and the ``total`` of rows.

    Range-partitions the rows on the order and sorts each partition, so no
    task holds more than one range. Positions are each partition's offset
    (from a table with one row per partition) plus the row's index within
    it. The sorted data is checkpointed first, so both passes see the same
    partitions.
    """
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .transform(durable)
    )
    part = F.shiftrightunsigned(F.col("_row"), 33)
    index = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("total"),
    )
    # One row per partition of the sorted rows: small by construction.
    return ordered.join(F.broadcast(offsets), part == F.col("_part")).select(
        *df.columns, (F.col("_offset") + index + 1).cast("long").alias("position"), F.col("total").cast("long")
    )
