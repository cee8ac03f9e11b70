"""Raw cart requests into typed cart events.

A shop request to the cart page carries its action in URL and form fields:

* an **add** when form ``product_id`` and ``quantity`` are both numeric, and
  nothing else, whether or not the add is later accepted;
* otherwise a **remove** of ``query['remove']`` when it is a canonical
  integer, followed by either the **sets** of every form field
  ``quantity-<canonical integer>`` with a numeric value (when the form holds
  ``update``) or one **checkout** (when it holds ``placeorder``).

Signing out ends the whole web session, which empties the cart, so each
``logout`` account request becomes a **clear**. A remove is ordered before
the other events of its request: its ``seq`` is ``2*seq``, all others get
``2*seq + 1``. Decoding is row-local (no shuffle) and works the same on a
batch or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketry.functions import canonical_int, is_canonical_int, is_numeric, truncated, whole_value

_QUANTITY_FIELD = r"^quantity-(0|-?[1-9][0-9]*)\z"

EVENT_COLUMNS = ["session_id", "seq", "ts", "op", "product_id", "quantity"]


def _event(op: str, seq: F.Column, product_id: F.Column, quantity: F.Column) -> F.Column:
    return F.struct(
        F.lit(op).alias("op"),
        seq.alias("seq"),
        product_id.cast(LongType()).alias("product_id"),
        quantity.cast(LongType()).alias("quantity"),
    )


def _no_events() -> F.Column:
    return F.filter(F.array(_event("none", F.lit(0), F.lit(None), F.lit(None))), lambda e: F.lit(False))


def cart_request_events(seq: str = "seq", query: str = "query", form: str = "form") -> F.Column:
    """The ordered array of cart events one cart-page request decodes to."""
    q, f = F.col(query), F.col(form)
    late_seq = F.col(seq) * 2 + 1
    product_text, quantity_text = f.getItem("product_id"), f.getItem("quantity")

    is_add = is_numeric(product_text) & is_numeric(quantity_text)
    add = F.array(_event("add", late_seq, whole_value(product_text), truncated(quantity_text)))

    remove_text = q.getItem("remove")
    remove = F.when(
        is_canonical_int(remove_text),
        F.array(_event("remove", F.col(seq) * 2, canonical_int(remove_text), F.lit(None))),
    ).otherwise(_no_events())

    quantity_fields = F.filter(
        F.map_entries(f),
        lambda e: e["key"].rlike(_QUANTITY_FIELD) & is_numeric(e["value"]),
    )
    sets = F.transform(
        quantity_fields,
        lambda e: _event("set", late_seq, F.regexp_replace(e["key"], "^quantity-", "").try_cast("bigint"), truncated(e["value"])),
    )
    checkout = F.array(_event("checkout", late_seq, F.lit(None), F.lit(None)))
    tail = (
        F.when(F.map_contains_key(f, "update"), sets)
        .when(F.map_contains_key(f, "placeorder"), checkout)
        .otherwise(_no_events())
    )
    return F.when(is_add, add).otherwise(F.concat(remove, tail))


def decode_shop_requests(shop_requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cart events of the cart-page requests; other pages decode to nothing."""
    cart = shop_requests.filter(F.col("query").getItem("page") == F.lit("cart"))
    exploded = cart.select("session_id", "ts", *keep, F.inline(cart_request_events()))
    return exploded.select(*EVENT_COLUMNS, *keep)


def decode_logouts(account_requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One clear event per logout request."""
    return account_requests.filter(F.col("op") == F.lit("logout")).select(
        "session_id",
        (F.col("seq") * 2 + 1).alias("seq"),
        "ts",
        F.lit("clear").alias("op"),
        F.lit(None).cast(LongType()).alias("product_id"),
        F.lit(None).cast(LongType()).alias("quantity"),
        *keep,
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Drop the events of re-delivered requests.

    Copies of a request decode to identical events, and ``(seq,
    product_id)`` identifies an event (a request's remove and its other
    events differ in ``seq``, its sets differ in product), so dropping
    repeated keys after decoding equals decoding copy-free requests, while
    the shuffle carries narrow event rows instead of whole request maps.
    """
    return events.dropDuplicates(["seq", "product_id"])


def decode_cart_requests(shop_requests: DataFrame, account_requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All cart events of both logs; copies decode to repeated events.

    ``keep`` names extra request columns (such as ``received_at``) to carry
    onto every event.
    """
    return decode_shop_requests(shop_requests, keep).unionByName(decode_logouts(account_requests, keep))
