"""When each cart line was in the cart, for "time in cart" and removal analysis.

A line is present from the first valid add after its last reset (a remove
of that line, or a clear of the whole cart) until the next reset. Sets never
create or delete a line, so presence depends only on adds and resets; a
positive set inside a presence interval overwrites the quantity.

Everything is computed with chunked running aggregates (see ``scan``) and
grouped aggregates: no window spans a whole session or line, and no table
is joined row by row against a hot key. Inputs read more than once are
checkpointed, so each is computed once and recovers from a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketry.operators.carts import KEY, valid_adds
from basketry.operators.scan import chunk_width, running_aggregate, running_aggregates
from basketry.session import durable

# The smallest BIGINT: stands for "no reset yet" in grouping keys and comparisons.
_NEVER = -(2**63)


def cart_line_history(events: DataFrame, products: DataFrame, width: int | None = None) -> DataFrame:
    """One row per presence interval of a cart line.

    Columns: session_id, product_id, opened_seq (the add that created the
    line), closed_seq and closed_by ("remove" or "clear"; both null while
    the line is still in the cart), adds and units_added (valid adds in the
    interval), sets (positive sets applied in it) and quantity (when it was
    closed, or now).
    """
    e = events.select("session_id", "seq", "op", "product_id", "quantity")
    if width is None:
        width = chunk_width(e, "seq")
    adds = valid_adds(e, products).select(*KEY, "seq", "quantity", F.lit("add").alias("kind"))
    lines = adds.select(*KEY).distinct()
    others = e.filter(
        F.col("product_id").isNotNull()
        & ((F.col("op") == "remove") | ((F.col("op") == "set") & (F.col("quantity") > 0)))
    ).join(lines, KEY, "left_semi")
    line_rows = adds.unionByName(others.select(*KEY, "seq", "quantity", F.col("op").alias("kind")))
    clears = e.filter(F.col("op") == "clear").select("session_id", "seq")

    def seq_if(kind: str) -> F.Column:
        return F.when(F.col("kind") == kind, F.col("seq"))

    # Per line event, strictly before it: the last remove, the last add, and
    # the units added so far.
    ran = line_rows.withColumn("_remove", seq_if("remove")).withColumn("_add", seq_if("add"))
    ran = ran.withColumn("_units", F.when(F.col("kind") == "add", F.col("quantity"))).transform(durable)
    specs = [("_remove", "last_remove", "max"), ("_add", "last_add", "max"), ("_units", "units_before", "sum")]
    ran = running_aggregates(ran, KEY, "seq", specs, inclusive=False, width=width)

    # Per line event, the session's last clear strictly before it.
    session_rows = ran.select("*", F.lit(None).cast(LongType()).alias("_clear")).unionByName(
        clears.select(
            "session_id",
            F.lit(None).cast(LongType()).alias("product_id"),
            "seq",
            F.lit(None).cast(LongType()).alias("quantity"),
            F.lit("clear").alias("kind"),
            *[F.lit(None).cast(LongType()).alias(c) for c in ("_remove", "_add", "_units")],
            *[F.lit(None).cast(LongType()).alias(c) for c in ("last_remove", "last_add", "units_before")],
            F.col("seq").alias("_clear"),
        )
    ).transform(durable)
    ran = running_aggregate(
        session_rows, ["session_id"], "seq", "_clear", "last_clear", "max", inclusive=False, width=width
    ).filter(F.col("kind") != "clear")

    reset = F.coalesce(F.greatest("last_remove", "last_clear"), F.lit(_NEVER))
    present = F.coalesce(F.col("last_add"), F.lit(_NEVER)) > reset
    marked = ran.select(*KEY, "seq", "quantity", "kind", "units_before", reset.alias("reset_at"), present.alias("present"))
    marked = marked.transform(durable)

    opened = (
        marked.filter(F.col("kind") == "add")
        .groupBy(*KEY, "reset_at")
        .agg(
            F.min("seq").alias("opened_seq"),
            F.count("*").alias("adds"),
            F.sum("quantity").alias("units_added"),
            F.min("units_before").alias("_units_at_open"),
        )
    )
    applied_sets = (
        marked.filter((F.col("kind") == "set") & F.col("present"))
        .groupBy(*KEY, "reset_at")
        .agg(
            F.count("*").alias("sets"),
            F.max(F.struct(F.col("seq").alias("at"), F.col("quantity").alias("q"), "units_before")).alias("_last_set"),
        )
    )
    removed = (
        marked.filter((F.col("kind") == "remove") & F.col("present"))
        .groupBy(*KEY, "reset_at")
        .agg(F.min("seq").alias("_removed_at"))
    )

    # The session's first clear after each opening: a running max over
    # negated seq, so "earlier" in the scan means later in the session.
    openings = opened.select(
        "session_id", "product_id", "reset_at", (-F.col("opened_seq")).alias("_neg"),
        F.lit(None).cast(LongType()).alias("_clear"),
    )
    later_clears = clears.select(
        "session_id",
        F.lit(None).cast(LongType()).alias("product_id"),
        F.lit(None).cast(LongType()).alias("reset_at"),
        (-F.col("seq")).alias("_neg"),
        (-F.col("seq")).alias("_clear"),
    )
    next_clear = (
        running_aggregate(
            openings.unionByName(later_clears), ["session_id"], "_neg", "_clear", "_next", "max", inclusive=False,
            width=width,
        )
        .filter(F.col("product_id").isNotNull())
        .select(*KEY, "reset_at", (-F.col("_next")).alias("_cleared_at"))
    )

    closed_seq = F.least("_removed_at", "_cleared_at")
    closed_by = F.when(F.col("_removed_at") == closed_seq, F.lit("remove")).when(
        F.col("_cleared_at") == closed_seq, F.lit("clear")
    )
    tail_units = F.col("units_added") - (F.col("_last_set.units_before") - F.col("_units_at_open"))
    quantity = F.when(F.col("_last_set").isNotNull(), F.col("_last_set.q") + tail_units).otherwise(F.col("units_added"))
    return (
        opened.join(applied_sets, [*KEY, "reset_at"], "left")
        .join(removed, [*KEY, "reset_at"], "left")
        .join(next_clear, [*KEY, "reset_at"], "left")
        .select(
            *KEY,
            "opened_seq",
            closed_seq.alias("closed_seq"),
            closed_by.alias("closed_by"),
            "adds",
            F.col("units_added").cast(LongType()).alias("units_added"),
            F.coalesce(F.col("sets"), F.lit(0)).cast(LongType()).alias("sets"),
            quantity.cast(LongType()).alias("quantity"),
        )
    )
