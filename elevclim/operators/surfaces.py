"""Apply the elevation lines to grid cells and summarize them by state and elevation band.

A line is linear in elevation, so the mean prediction over a group of cells equals the
prediction at the group's mean elevation. The summaries therefore average elevations first
and never expand cells by metric and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elevclim.functions.bands import band_label, elevation_band
from elevclim.settings import BAND_WIDTH, METRICS


def _models_by_metric(models: DataFrame) -> DataFrame:
    """The model table, at most one row per metric and period, so always safe to broadcast."""
    return F.broadcast(models.select("metric", "period", "slope", "intercept"))


def _with_metrics(df: DataFrame, models: DataFrame, metrics=METRICS) -> DataFrame:
    """Each row once per metric; the equi-join on ``metric`` that follows keeps those with a model."""
    return df.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in metrics])))


def predict_cells(cells: DataFrame, models: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per cell, metric of ``metrics`` and period with a model: ``value = elevation * slope + intercept``.
    Values are not clamped, so predicted precipitation can be negative."""
    expanded = _with_metrics(cells, models, metrics).join(_models_by_metric(models), "metric")
    return expanded.withColumn("value", F.col("elevation") * F.col("slope") + F.col("intercept")).drop(
        "slope", "intercept"
    )


def _summarize(groups: DataFrame, keys: list[str], models: DataFrame) -> DataFrame:
    expanded = _with_metrics(groups, models).join(_models_by_metric(models), "metric")
    return expanded.select(
        "metric", *keys, "period", (F.col("_mean_elevation") * F.col("slope") + F.col("intercept")).alias("value")
    )


def summarize_states(cells: DataFrame, models: DataFrame, state_names: DataFrame) -> DataFrame:
    """Mean predicted value over each state's cells per metric and period, keyed by state name.

    Cell codes meet ``state_names`` without regard to case; cells of unknown codes are left out.
    """
    per_state = cells.groupBy(F.upper("state").alias("_code")).agg(F.avg("elevation").alias("_mean_elevation"))
    names = state_names.select(F.upper("state").alias("_code"), "state_name")
    named = per_state.join(names, "_code").drop("_code")
    return _summarize(named, ["state_name"], models).select("metric", "state_name", "period", "value")


def summarize_bands(cells: DataFrame, models: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Mean predicted value per elevation band, metric and period over all cells."""
    band = elevation_band(F.col("elevation"), width)
    per_band = cells.groupBy(band.alias("band")).agg(F.avg("elevation").alias("_mean_elevation"))
    per_band = per_band.withColumn("band_label", band_label(F.col("band"), width))
    return _summarize(per_band, ["band", "band_label"], models).select(
        "metric", "band", "band_label", "period", "value"
    )
