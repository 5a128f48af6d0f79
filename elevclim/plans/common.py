"""Derived tables shared by the jobs, built lazily from the input folder, and table outputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.operators import normals as normals_ops
from elevclim.operators.raster import land_cells
from elevclim.operators.readings import daily_from_readings, monthly_rollup
from elevclim.operators.regression import fit_lines
from elevclim.operators.stations import kept_stations
from elevclim.session import workspace
from elevclim.sources import tables

log = logging.getLogger("elevclim")


def stations(spark: SparkSession, root: str) -> DataFrame:
    """Kept contiguous-US stations with ids in code order."""
    return kept_stations(tables.read_station_lines(spark, root))


def daily(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept station and real day with readings."""
    return daily_from_readings(tables.read_observations(spark, root), stations(spark, root))


def monthly(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept station and calendar month."""
    return monthly_rollup(daily(spark, root))


def station_normals(spark: SparkSession, root: str) -> DataFrame:
    return normals_ops.station_normals(monthly(spark, root))


def month_normals(spark: SparkSession, root: str) -> DataFrame:
    return normals_ops.month_normals(monthly(spark, root))


def models(spark: SparkSession, root: str) -> DataFrame:
    """The national elevation line of each metric and period."""
    return fit_lines(station_normals(spark, root), ["metric", "period"])


def cells(spark: SparkSession, root: str, keep_dx: bool = False) -> DataFrame:
    """Grid cells clipped to the state boundaries, of usable elevation."""
    return land_cells(
        tables.read_raster_strips(spark, root), tables.read_zone_vertices(spark, root), keep_dx=keep_dx
    )


def state_names(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_state_names(spark, root)


def save(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and continue from the stored copy."""
    if partition_by:
        # For columns of few values: each task writes one file for each, without a shuffle.
        writer = df.write.mode("overwrite").format(fmt).partitionBy(partition_by)
    else:
        writer = df.write.mode("overwrite").format(fmt)
    writer.save(path)
    stored = df.sparkSession.read.format(fmt).load(path)
    return stored.select(*df.columns)


def save_in_workspace(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Store ``df`` in a new folder below the shared checkpoint folder and read it back."""
    return save(df, workspace(df.sparkSession, name), partition_by)


def report_fits(fitted: DataFrame, keys: list[str]) -> None:
    """Log each fitted line's slope, intercept, r2 and size (the model table is small)."""
    if not log.isEnabledFor(logging.INFO):
        return
    for row in fitted.orderBy(*keys).collect():
        log.info("fit %s", row.asDict())
