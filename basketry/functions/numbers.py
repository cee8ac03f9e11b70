"""Numbers written as request text.

The shop accepts a value as a number when it looks like a decimal or
scientific literal, optionally padded with white space, and converts it to
an integer by truncating toward zero. Array keys in its forms and URLs are
only ever matched as canonical integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric string: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, surrounding white space allowed.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# A canonical integer: zero, or a non-zero digit string with an optional minus.
CANONICAL_INT_PATTERN = r"^(0|-?[1-9][0-9]*)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def is_numeric(text: Column | str) -> Column:
    """True when the text is a number by the shop's rule; false for null."""
    return F.coalesce(_col(text).rlike(NUMERIC_PATTERN), F.lit(False))


def numeric_value(text: Column | str) -> Column:
    """The value of a numeric text as a double; null when not numeric."""
    return F.when(is_numeric(text), _stripped(text).try_cast("double"))


def truncated(text: Column | str) -> Column:
    """The integer a numeric text converts to, truncated toward zero."""
    t = _stripped(text)
    digits = F.regexp_extract(t, r"^[+-]?\d*", 0)
    # Digits convert exactly; only exponents need the double.
    exact = F.when(digits.rlike(r"\d"), digits.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return F.when(is_numeric(text), F.when(t.rlike("[eE]"), numeric_value(text).try_cast("bigint")).otherwise(exact))


def whole_value(text: Column | str) -> Column:
    """The integer value of a numeric text when it is whole, else null."""
    t, v = _stripped(text), numeric_value(text)
    whole = F.when(t.rlike("[eE]"), v % F.lit(1.0) == F.lit(0.0)).otherwise(~t.rlike(r"\.\d*[1-9]"))
    return F.when(whole, truncated(text))


def is_canonical_int(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(CANONICAL_INT_PATTERN), F.lit(False))


def canonical_int(text: Column | str) -> Column:
    """The integer of a canonical integer text, else null."""
    t = _col(text)
    return F.when(is_canonical_int(t), t.try_cast("bigint"))
