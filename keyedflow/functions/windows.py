"""Tumbling event-time windows, epoch-aligned, as [start, end)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def window_start(ts: Column, size_seconds: int = 5) -> Column:
    """Start of the tumbling window holding ``ts``."""
    us = F.unix_micros(ts)
    width = size_seconds * MICROS
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def window_end(ts: Column, size_seconds: int = 5) -> Column:
    """End (exclusive) of the tumbling window holding ``ts``."""
    us = F.unix_micros(ts)
    width = size_seconds * MICROS
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)) + F.lit(width))
