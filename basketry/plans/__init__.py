"""Jobs wired to a folder of store tables, each ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import inspect


def stream_jobs() -> dict:
    """Every streaming job by name; each runs until caught up, then returns its result."""
    from basketry.streaming import jobs as streams

    return {
        name: fn
        for name, fn in inspect.getmembers(streams, inspect.isfunction)
        if name.startswith("stream_") and fn.__module__ == streams.__name__
    }
