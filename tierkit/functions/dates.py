"""Consecutive date windows over a range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_window_starts(start: Column, end: Column, step_days: int) -> Column:
    """``start + k * step`` for every k with the result before ``end``; empty when start >= end."""
    if step_days <= 0:
        raise ValueError("the window step must be positive")
    starts = F.sequence(start, F.date_sub(end, 1), F.make_interval(days=F.lit(step_days)))
    return F.when(start < end, starts).otherwise(F.array().cast("array<date>"))


def date_window_end(window_start: Column, end: Column, step_days: int, subtract_days: int) -> Column:
    """``min(window_start + step, end) - subtract``: with a one-day subtraction the windows tile the range."""
    return F.date_sub(F.least(F.date_add(window_start, step_days), end), subtract_days)
