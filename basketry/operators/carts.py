"""Shopping carts from cart events, and what the carts are worth.

A cart is a long table ``(session_id, product_id, quantity)``. The shop's
rules, applied per session in ``seq`` order from an empty cart:

* an add counts only when its product exists and its quantity is positive;
  it adds to the line, creating it when absent;
* a remove deletes the line; a clear (logout) empties the whole cart;
* a set with a positive quantity overwrites an existing line and never
  creates one; other sets do nothing; a checkout changes nothing;
* stock never caps a quantity.

``replay_carts`` computes the final carts with aggregates and joins only, so
a session with a huge share of all events never lands in a single task. The
idea: for a line let ``R`` be its last reset (remove, or the session's last
clear) and ``B`` the later of ``R`` and the line's last positive set. After
``B`` only adds follow, so the quantity is the sum of those adds, plus the
set's quantity when ``B`` is a set that found the line present (an add lies
between ``R`` and ``B``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from basketry.operators.scan import chunk_width

KEY = ["session_id", "product_id"]


# The smallest BIGINT: orders a carried-over cart line before every event.
_BEFORE_ALL = -(2**63)


def product_ids(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"))


def positive_adds(events: DataFrame) -> DataFrame:
    """Adds with a positive quantity, of products that exist or not."""
    return events.filter((F.col("op") == "add") & (F.col("quantity") > 0) & F.col("product_id").isNotNull())


def valid_adds(events: DataFrame, products: DataFrame) -> DataFrame:
    """Adds of existing products with a positive quantity."""
    return positive_adds(events).join(product_ids(products), "product_id", "left_semi")


def replay_carts(events: DataFrame, products: DataFrame, width: int | None = None) -> DataFrame:
    """Every session's final cart: one row per line with quantity > 0.

    ``width`` is the seq range of the chunks adds are folded in (see
    ``_fold_adds``); by default it is derived from the data.
    """
    e = events.select("session_id", "seq", "op", "product_id", "quantity")
    is_add, is_set, is_remove = F.col("op") == "add", F.col("op") == "set", F.col("op") == "remove"
    line_events = e.filter(
        F.col("product_id").isNotNull() & (((is_add | is_set) & (F.col("quantity") > 0)) | is_remove)
    )
    clears = e.filter(F.col("op") == "clear").groupBy("session_id").agg(F.max("seq").alias("cleared_at"))

    stats = line_events.groupBy(*KEY).agg(
        F.max(F.when(is_remove, F.col("seq"))).alias("removed_at"),
        F.max(F.when(is_set, F.struct(F.col("seq").alias("at"), F.col("quantity").alias("q")))).alias("last_set"),
        F.count(F.when(is_add, 1)).alias("n_adds"),
    )
    reset_at = F.greatest("removed_at", "cleared_at")
    lines = (
        stats.filter(F.col("n_adds") > 0)
        .join(product_ids(products), "product_id", "left_semi")
        .join(clears, "session_id", "left")
        .select(
            *KEY,
            reset_at.alias("reset_at"),
            F.col("last_set.at").alias("set_at"),
            F.col("last_set.q").alias("set_quantity"),
        )
        .withColumn("barrier", F.greatest("reset_at", "set_at"))
    )

    adds = line_events.filter(is_add).select(*KEY, "seq", "quantity")
    folded = _fold_adds(adds, lines, width)
    present_at_set = F.col("set_is_barrier") & (F.col("adds_before_set") > 0)
    quantity = F.when(present_at_set, F.col("set_quantity") + F.coalesce("tail_units", F.lit(0))).when(
        F.col("tail_adds") > 0, F.col("tail_units")
    )
    return folded.select(*KEY, quantity.cast(LongType()).alias("quantity")).filter(F.col("quantity").isNotNull())


def _fold_adds(adds: DataFrame, lines: DataFrame, width: int | None) -> DataFrame:
    """Per line: units and count of adds after the barrier, adds between reset and barrier.

    Adds are cut into chunks of ``width`` consecutive seq values. Chunks
    wholly after a line's barrier, or wholly between its reset and barrier,
    count through a pre-aggregated summary (one row per line and chunk); only
    the chunks holding the reset or the barrier are joined row by row. Every
    join key therefore holds at most one chunk, however many adds one line has.
    """
    if width is None:
        width = chunk_width(adds, "seq")
    chunk = F.expr(f"seq div {int(width)}")
    c = adds.withColumn("_chunk", chunk)
    summary = c.groupBy(*KEY, "_chunk").agg(F.sum("quantity").alias("_q"), F.count("*").alias("_n"))

    bounds = lines.select(
        *KEY,
        "reset_at",
        "barrier",
        "set_at",
        "set_quantity",
        F.expr(f"barrier div {int(width)}").alias("_cb"),
        F.expr(f"reset_at div {int(width)}").alias("_cr"),
    )
    set_is_barrier = F.col("set_at").isNotNull() & (F.col("reset_at").isNull() | (F.col("set_at") > F.col("reset_at")))
    whole_after = F.col("_cb").isNull() | (F.col("_chunk") > F.col("_cb"))
    whole_between = (F.col("_cr").isNull() | (F.col("_chunk") > F.col("_cr"))) & (F.col("_chunk") < F.col("_cb"))
    by_chunks = (
        summary.join(bounds, KEY)
        .groupBy(*KEY)
        .agg(
            F.sum(F.when(whole_after, F.col("_q"))).alias("_tail_q"),
            F.sum(F.when(whole_after, F.col("_n"))).alias("_tail_n"),
            F.sum(F.when(whole_between, F.col("_n"))).alias("_between_n"),
        )
    )

    edges = bounds.select(
        *KEY, "reset_at", "barrier", F.explode(F.array_distinct(F.array("_cb", "_cr"))).alias("_chunk")
    ).filter(F.col("_chunk").isNotNull())
    edge_adds = c.join(edges, [*KEY, "_chunk"])
    after = F.col("seq") > F.col("barrier")
    between = (F.col("reset_at").isNull() | (F.col("seq") > F.col("reset_at"))) & (F.col("seq") < F.col("barrier"))
    by_rows = edge_adds.groupBy(*KEY).agg(
        F.sum(F.when(after, F.col("quantity"))).alias("_edge_tail_q"),
        F.count(F.when(after, 1)).alias("_edge_tail_n"),
        F.count(F.when(between, 1)).alias("_edge_between_n"),
    )

    zero = F.lit(0)
    return (
        bounds.join(by_chunks, KEY, "left")
        .join(by_rows, KEY, "left")
        .select(
            *KEY,
            (F.coalesce("_tail_q", zero) + F.coalesce("_edge_tail_q", zero)).alias("tail_units"),
            (F.coalesce("_tail_n", zero) + F.coalesce("_edge_tail_n", zero)).alias("tail_adds"),
            (F.coalesce("_between_n", zero) + F.coalesce("_edge_between_n", zero)).alias("adds_before_set"),
            set_is_barrier.alias("set_is_barrier"),
            "set_quantity",
        )
    )


def carts_as_of(events: DataFrame, products: DataFrame, instant, width: int | None = None) -> DataFrame:
    """Carts as they stood at ``instant``: only events served before it count."""
    return replay_carts(events.filter(F.col("ts") < F.lit(instant)), products, width)


def add_to_carts(carts: DataFrame, adds: DataFrame) -> DataFrame:
    """Add accepted adds to a carts snapshot; order does not matter."""
    changes = adds.select(*KEY, "quantity")
    return carts.select(*KEY, "quantity").unionByName(changes).groupBy(*KEY).agg(F.sum("quantity").alias("quantity"))


def remove_from_carts(carts: DataFrame, removes: DataFrame) -> DataFrame:
    """Delete every line some remove targets; absent lines are ignored.

    Removes are reduced to one row per line first, so a line removed many
    times is a single key on the anti-join's lookup side.
    """
    return carts.join(removes.select(*KEY).distinct(), KEY, "left_anti")


def update_quantities(carts: DataFrame, sets: DataFrame) -> DataFrame:
    """Overwrite existing lines with their latest positive set."""
    latest = (
        sets.filter(F.col("quantity") > 0)
        .groupBy(*KEY)
        .agg(F.max(F.struct(F.col("seq").alias("at"), F.col("quantity").alias("q"))).alias("latest"))
    )
    return carts.join(latest, KEY, "left").select(*KEY, F.coalesce(F.col("latest.q"), F.col("quantity")).alias("quantity"))


def apply_cart_changes(
    previous: DataFrame, later_events: DataFrame, products: DataFrame, width: int | None = None
) -> DataFrame:
    """Carts after ``later_events``, starting from the ``previous`` carts.

    Each previous line enters the replay as an add of its quantity ordered
    before every later event, which reproduces the state at the cutoff; the
    result equals a replay of the full history.
    """
    # The carried-over lines lie far before all events and would stretch the chunks.
    width = width or chunk_width(later_events, "seq")
    seeded = previous.select(
        "session_id",
        F.lit(_BEFORE_ALL).cast(LongType()).alias("seq"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit("add").alias("op"),
        "product_id",
        "quantity",
    )
    return replay_carts(seeded.unionByName(later_events.select(*seeded.columns)), products, width)


def priced_cart_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of existing products with current name, image, price and total."""
    p = products.select(F.col("id").alias("product_id"), "name", "img", "price")
    return carts.join(p, "product_id").select(
        *KEY,
        "quantity",
        "name",
        "img",
        "price",
        (F.col("price") * F.col("quantity").cast(DecimalType(20, 0))).alias("line_total"),
    )


def cart_values(sessions: DataFrame, carts: DataFrame, products: DataFrame) -> DataFrame:
    """Per session: lines, units and subtotal at current prices (0 when empty)."""
    p = products.select(F.col("id").alias("product_id"), "price")
    per_session = (
        carts.join(p, "product_id", "left")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("price") * F.col("quantity").cast(DecimalType(20, 0))).alias("subtotal"),
        )
    )
    return sessions.select("session_id").join(per_session, "session_id", "left").select(
        "session_id",
        F.coalesce("n_items", F.lit(0)).cast(LongType()).alias("n_items"),
        F.coalesce("units", F.lit(0)).cast(LongType()).alias("units"),
        F.coalesce("subtotal", F.lit(0)).cast(DecimalType(38, 2)).alias("subtotal"),
    )


def cart_item_counts(sessions: DataFrame, carts: DataFrame) -> DataFrame:
    """The cart badge: distinct products per session, 0 without a cart."""
    counts = carts.groupBy("session_id").agg(F.count("*").alias("n_items"))
    return sessions.select("session_id").join(counts, "session_id", "left").select(
        "session_id", F.coalesce("n_items", F.lit(0)).cast(LongType()).alias("n_items")
    )


def stock_violations(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Lines holding more units than the product has in stock."""
    p = products.select(F.col("id").alias("product_id"), "stock")
    return (
        carts.join(p, "product_id")
        .filter(F.col("quantity") > F.col("stock"))
        .select(*KEY, "quantity", "stock", (F.col("quantity") - F.col("stock")).alias("excess"))
    )


def cart_totals(
    carts: DataFrame,
    products: DataFrame,
    checkout_choices: DataFrame,
    price_factor: str = "0.5",
    shipping_fee: str = "200.00",
) -> DataFrame:
    """Order totals of non-empty carts: units, subtotal, discount, shipping.

    ``checkout_choices`` holds ``(session_id, seq, shipping)`` for every
    checkout; the latest checkout of a session decides whether the flat
    shipping charge applies (``shipping == '1'``).
    """
    p = products.select(F.col("id").alias("product_id"), "price")
    sums = (
        carts.join(p, "product_id", "left")
        .groupBy("session_id")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum(F.col("price") * F.col("quantity").cast(DecimalType(20, 0))).cast(DecimalType(38, 2)).alias("subtotal"),
        )
    )
    latest = checkout_choices.groupBy("session_id").agg(
        F.max(F.struct("seq", "shipping")).getField("shipping").alias("shipping_choice")
    )
    fee = F.lit(shipping_fee).cast(DecimalType(12, 2))
    no_fee = F.lit("0.00").cast(DecimalType(12, 2))
    shipping = F.when(F.col("shipping_choice") == F.lit("1"), fee).otherwise(no_fee)
    factor = F.lit(price_factor).cast(DecimalType(3, 2))
    return (
        sums.join(latest, "session_id", "left")
        .select(
            "session_id",
            F.col("total_quantity").cast(LongType()).alias("total_quantity"),
            F.coalesce("subtotal", F.lit(0).cast(DecimalType(38, 2))).alias("subtotal"),
            shipping.alias("shipping"),
        )
        .withColumn("discounted", F.round(F.col("subtotal") * factor, 2).cast(DecimalType(38, 2)))
        .withColumn("total", (F.col("discounted") + F.col("shipping")).cast(DecimalType(38, 2)))
        .select("session_id", "total_quantity", "subtotal", "discounted", "shipping", "total")
    )


def product_demand(products: DataFrame, events: DataFrame, carts: DataFrame) -> DataFrame:
    """Per product: accepted adds and units added, carts holding it and units."""
    adds = (
        events.filter((F.col("op") == "add") & (F.col("quantity") > 0) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("valid_adds"), F.sum("quantity").alias("units_added"))
    )
    held = carts.groupBy("product_id").agg(F.count("*").alias("carts"), F.sum("quantity").alias("units_in_carts"))
    zero = F.lit(0).cast(LongType())
    return (
        products.select(F.col("id").alias("product_id"))
        .join(adds, "product_id", "left")
        .join(held, "product_id", "left")
        .select(
            F.col("product_id").alias("id"),
            F.coalesce("valid_adds", zero).alias("valid_adds"),
            F.coalesce("units_added", zero).cast(LongType()).alias("units_added"),
            F.coalesce("carts", zero).alias("carts"),
            F.coalesce("units_in_carts", zero).cast(LongType()).alias("units_in_carts"),
        )
    )


def top_cart_products(carts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most units in carts, ties by lower id."""
    from pyspark.sql import Window

    per_product = carts.groupBy("product_id").agg(
        F.sum("quantity").cast(LongType()).alias("units"), F.count("*").alias("carts")
    )
    top = per_product.orderBy(F.desc("units"), F.asc("product_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("units"), F.asc("product_id")))
    return top.select(rank.cast("int").alias("rank"), "product_id", "units", "carts")
