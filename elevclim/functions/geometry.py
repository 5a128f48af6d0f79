"""Geometry expressions for the even-odd point-in-polygon rule on horizontal scanlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def crosses_scanline(y: Column, y_low: Column, y_high: Column) -> Column:
    """An edge with ends ordered by y (``y_low < y_high``) crosses the horizontal line at ``y``.

    This is the half-open form of ``(y1 > y) != (y2 > y)``, so a vertex lying exactly on the
    line is counted once for the edge above it and never twice.
    """
    return (y_low <= y) & (y < y_high)


def crossing_x(y: Column, x_low: Column, y_low: Column, x_high: Column, y_high: Column) -> Column:
    """x where the edge from (x_low, y_low) to (x_high, y_high) meets the line at ``y``.

    Both neighbours of a shared border store its ends in the same (y-ordered) way, so they
    compute the same crossing bit for bit and no pixel centre is given to both.
    """
    return x_low + (y - y_low) * (x_high - x_low) / (y_high - y_low)


def odd_count_right_of(x: Column, crossings: Column) -> Column:
    """True when an odd number of ``crossings`` lie strictly right of ``x`` (inside the zone)."""
    return (F.size(F.filter(crossings, lambda c: c > x)) % 2) == 1
