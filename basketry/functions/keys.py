"""Join keys of the account tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_key(email: Column | str) -> Column:
    """Addresses compare ignoring case; spaces and other characters count."""
    c = F.col(email) if isinstance(email, str) else email
    return F.lower(c)


def usable_token(token: Column | str) -> Column:
    """A token that can match: null and empty tokens never match anything."""
    c = F.col(token) if isinstance(token, str) else token
    return F.when(c != F.lit(""), c)
