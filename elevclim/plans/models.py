"""Model jobs: the fifteen national elevation lines and their variants and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.operators.regression import (
    fit_lines,
    fit_planes,
    leave_one_out_errors,
    trimmed_fits,
    with_prediction,
)
from elevclim.plans import common
from elevclim.plans.sql_common import CATALOGUE_VIEWS, DAILY_VIEWS, MODEL_VIEWS, MONTHLY_VIEWS, fit_select, with_views

MODEL_KEY = ["metric", "period"]


def elevation_models(spark: SparkSession, root: str) -> DataFrame:
    """One national least-squares line of station normal on elevation per metric and period,
    stored as a table; the fit statistics are logged."""
    stored = common.save_in_workspace(common.models(spark, root), "models")
    common.report_fits(stored, MODEL_KEY)
    return stored


def station_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Each station normal beside its national line's prediction and the residual."""
    normals = common.save_in_workspace(common.station_normals(spark, root), "station-normals")
    scored = with_prediction(normals, fit_lines(normals, MODEL_KEY), MODEL_KEY)
    return scored.select(
        "metric", "period", "id", "elevation", "value", "predicted",
        (F.col("value") - F.col("predicted")).alias("residual"),
    )


def loo_station_errors(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-out error of the elevation line at every station normal."""
    normals = common.save_in_workspace(common.station_normals(spark, root), "station-normals")
    errors = leave_one_out_errors(normals, MODEL_KEY)
    return errors.select("metric", "period", "id", "loo_error")


def _with_station_fields(spark: SparkSession, root: str, points: DataFrame, fields: list[str]) -> DataFrame:
    stations = common.stations(spark, root).select("id", *fields)
    return points.join(stations, "id")


def state_elevation_models(spark: SparkSession, root: str) -> DataFrame:
    """The elevation line fitted separately to each state's stations, per metric and period."""
    points = _with_station_fields(spark, root, common.station_normals(spark, root), ["state"])
    return fit_lines(points, ["state", *MODEL_KEY]).select(
        "state", "metric", "period", "slope", "intercept", "r2", "n"
    )


def multi_factor_models(spark: SparkSession, root: str) -> DataFrame:
    """Each metric and period fitted on elevation, latitude and longitude together."""
    points = _with_station_fields(spark, root, common.station_normals(spark, root), ["latitude", "longitude"])
    return fit_planes(
        points, MODEL_KEY, ["elevation", "latitude", "longitude"],
        names=["b_elevation", "b_latitude", "b_longitude"],
    )


def trimmed_elevation_models(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """The national line refitted round after round without stations whose residual exceeds
    ``threshold`` root-mean-square residuals, until no station is dropped."""
    normals = common.save_in_workspace(common.station_normals(spark, root), "station-normals")
    return trimmed_fits(normals, MODEL_KEY, threshold=threshold)


def monthly_elevation_models(spark: SparkSession, root: str) -> DataFrame:
    """The elevation line per calendar month as well as metric and period: seasonal lapse rates."""
    points = _with_station_fields(spark, root, common.month_normals(spark, root), ["elevation"])
    return fit_lines(points, [*MODEL_KEY, "month"]).select(
        "metric", "period", "month", "slope", "intercept", "r2", "n"
    )


# Reference SQL (DuckDB) for the exact jobs above, over the input tables as views.

ELEVATION_MODELS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS) + "SELECT * FROM models"

STATION_RESIDUALS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS) + """
SELECT s.metric, s.period, s.id, s.elevation, s.value, s.elevation * m.slope + m.intercept AS predicted,
       s.value - (s.elevation * m.slope + m.intercept) AS residual
FROM station_normals s JOIN models m ON m.metric = s.metric AND m.period = s.period"""

# Brute force: each station's line is refitted on all the other stations of its group.
LOO_STATION_ERRORS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + """
, others AS (
  SELECT a.metric, a.period, a.id, a.elevation AS own_x, a.value AS own_y, b.elevation, b.value
  FROM station_normals a JOIN station_normals b
    ON a.metric = b.metric AND a.period = b.period AND a.id <> b.id
), refits AS (
  SELECT metric, period, id, any_value(own_x) AS own_x, any_value(own_y) AS own_y,
         CASE WHEN min(elevation) = max(elevation) THEN 0.0 ELSE regr_slope(value, elevation) END AS slope,
         CASE WHEN min(elevation) = max(elevation) THEN avg(value) ELSE regr_intercept(value, elevation) END
           AS intercept
  FROM others GROUP BY metric, period, id
)
SELECT s.metric, s.period, s.id, r.own_y - (r.slope * r.own_x + r.intercept) AS loo_error
FROM station_normals s LEFT JOIN refits r ON r.metric = s.metric AND r.period = s.period AND r.id = s.id"""

STATE_ELEVATION_MODELS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + ", state_points AS (" + """
SELECT n.*, s.state FROM station_normals n JOIN stations s ON s.id = n.id)
""" + fit_select("state_points", "state, metric, period")

MONTHLY_ELEVATION_MODELS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + ", month_points AS (" + """
SELECT n.metric, n.period, n.month, n.id, n.value, s.elevation FROM month_normals n JOIN stations s ON s.id = n.id)
""" + fit_select("month_points", "metric, period, month")
