"""Elevation bands closed on the right: 0-200, 201-400, ..."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from elevclim.settings import BAND_WIDTH


def elevation_band(elevation: Column, width: int = BAND_WIDTH) -> Column:
    """``ceil(elevation / width)``, so 200 is in band 1 and 200.5 in band 2."""
    return F.ceil(elevation / F.lit(float(width))).cast("int")


def band_label(band: Column, width: int = BAND_WIDTH) -> Column:
    """``0-200`` for band 1, otherwise ``a-b`` with a = width * (band - 1) + 1 and b = width * band."""
    low = (band - 1) * width + 1
    high = band * width
    return F.when(band == 1, F.lit(f"0-{width}")).otherwise(
        F.concat(low.cast("string"), F.lit("-"), high.cast("string"))
    )
