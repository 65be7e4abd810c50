"""Reusable DataFrame operators: latest-per-key, type-2 versions, temporal lookups, candles, indicators."""
