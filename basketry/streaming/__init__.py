"""Structured Streaming versions of the cart, checkout and identity jobs."""
