"""Surface jobs: per-cell predictions and the state and band summaries built on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.operators.regression import fit_lines
from elevclim.operators.reshape import first_to_last, periods_to_wide
from elevclim.operators.surfaces import predict_cells, summarize_bands, summarize_states
from elevclim.plans import common
from elevclim.session import workspace
from elevclim.settings import METRICS, period_labels, wide_period_column
from elevclim.plans.sql_common import (
    CATALOGUE_VIEWS, CELL_VIEWS, DAILY_VIEWS, MODEL_VIEWS, MONTHLY_VIEWS, SUMMARY_VIEWS, change, wide, with_views,
)

CELL_FIELDS = ["state", "row_idx", "col_idx", "elevation"]


def stored_cells(spark: SparkSession, root: str) -> DataFrame:
    """The grid cells, clipped once and stored in files of even size for the surfaces computed on them."""
    cells = common.cells(spark, root).select(*CELL_FIELDS)
    return common.save_in_workspace(cells.hint("rebalance", "row_idx"), "cells")


def save_by_metric(surface: Callable[[str], DataFrame], out: str) -> DataFrame:
    """Write the rows that ``surface`` gives for each metric to their own folder of the table ``out``, and
    read the table back.

    One write per metric needs no sort. A single one would first have to sort all rows of a task by metric.
    """
    for metric in METRICS:
        rows = surface(metric)
        rows.drop("metric").write.mode("overwrite").parquet(f"{out}/metric={metric}")
    return rows.sparkSession.read.parquet(out).select(*rows.columns)


def build_surfaces(spark: SparkSession, root: str) -> DataFrame:
    """Persist the station normals and the fifteen models, then write the predicted tmax, tmin
    and prcp of every cell and period (not clamped) as the surface table."""
    normals = common.save_in_workspace(common.station_normals(spark, root), "normals")
    models = common.save_in_workspace(fit_lines(normals, ["metric", "period"]), "models")
    cells = stored_cells(spark, root)
    return save_by_metric(
        lambda metric: predict_cells(cells, models, [metric]).select(*CELL_FIELDS, "metric", "period", "value"),
        workspace(spark, "surface"),
    )


def cell_surface_wide(spark: SparkSession, root: str) -> DataFrame:
    """The per-cell predictions as one row per cell and metric with one column per period,
    written as one surface table per metric.

    The wide rows come straight from the cells joined to the per-metric model row, without a
    long intermediate.
    """
    models = common.save_in_workspace(common.models(spark, root), "models")
    # One row per metric: bounded by construction, so broadcast.
    wide_models = F.broadcast(periods_to_slopes(models))
    cells = stored_cells(spark, root)
    cols = []
    for label in period_labels():
        s, i = F.col(f"_s_{label}"), F.col(f"_i_{label}")
        cols.append((F.col("elevation") * s + i).alias(wide_period_column(label)))
    return save_by_metric(
        lambda metric: cells.withColumn("metric", F.lit(metric)).join(wide_models, "metric").select(*CELL_FIELDS, "metric", *cols),
        workspace(spark, "surface-wide"),
    )


def periods_to_slopes(models: DataFrame) -> DataFrame:
    """One row per metric with each period's slope and intercept side by side (NULL when the
    period has no model)."""
    aggs = []
    for label in period_labels():
        hit = F.col("period") == label
        aggs.append(F.max(F.when(hit, F.col("slope"))).alias(f"_s_{label}"))
        aggs.append(F.max(F.when(hit, F.col("intercept"))).alias(f"_i_{label}"))
    return models.groupBy("metric").agg(*aggs)


def state_summary_frame(spark: SparkSession, root: str) -> DataFrame:
    return summarize_states(common.cells(spark, root), common.models(spark, root), common.state_names(spark, root))


def band_summary_frame(spark: SparkSession, root: str) -> DataFrame:
    return summarize_bands(common.cells(spark, root), common.models(spark, root))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted value over each state's cells per metric and period, written as the
    state serving table: the data of the state bar chart."""
    return common.save_in_workspace(state_summary_frame(spark, root), "state-summary")


def band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted value per 200 m band, metric and period over all cells, written as the
    band serving table: the data of the elevation chart."""
    return common.save_in_workspace(band_summary_frame(spark, root), "band-summary")


def state_change(spark: SparkSession, root: str) -> DataFrame:
    """Per state and metric: the modelled change from the first to the last period."""
    return first_to_last(state_summary_frame(spark, root), ["metric", "state_name"]).select(
        "metric", "state_name", "first_value", "last_value", "change"
    )


def band_change(spark: SparkSession, root: str) -> DataFrame:
    """Per elevation band and metric: the modelled change from the first to the last period."""
    return first_to_last(band_summary_frame(spark, root), ["metric", "band", "band_label"]).select(
        "metric", "band", "band_label", "first_value", "last_value", "change"
    )


def observed_state_means(spark: SparkSession, root: str) -> DataFrame:
    """Per state code, metric and period: the mean measured station normal beside the
    modelled state value, to show what the national line misses."""
    stations = common.stations(spark, root).select("id", "state")
    normals = common.save_in_workspace(common.station_normals(spark, root), "station-normals")
    observed = (
        normals.join(stations, "id")
        .groupBy("state", "metric", "period")
        .agg(F.avg("value").alias("observed"), F.count(F.lit(1)).alias("stations"))
    )
    state_names = common.state_names(spark, root)
    names = state_names.select(F.upper("state").alias("_code"), "state_name")
    summary = summarize_states(common.cells(spark, root), fit_lines(normals, ["metric", "period"]), state_names)
    modelled = summary.join(names, "state_name").select(
        "_code", "metric", "period", F.col("value").alias("modelled")
    )
    joined = observed.withColumn("_code", F.upper("state")).join(modelled, ["_code", "metric", "period"], "left")
    return joined.select("state", "metric", "period", "observed", "stations", "modelled")


def wide_state_summary(summary: DataFrame) -> DataFrame:
    """State summary as one row per state name and metric with one column per period."""
    return periods_to_wide(summary, ["state_name", "metric"])


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

_SURFACE = """
surface AS (
  SELECT c.state, c.row_idx, c.col_idx, c.elevation, m.metric, m.period, c.elevation * m.slope + m.intercept AS value
  FROM cells c CROSS JOIN models m
)"""

BUILD_SURFACES_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS, _SURFACE) + "SELECT * FROM surface"

CELL_SURFACE_WIDE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS, _SURFACE) + wide("surface", "state, row_idx, col_idx, elevation, metric")

STATE_SUMMARY_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS) + "SELECT * FROM state_summary"

BAND_SUMMARY_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS) + "SELECT * FROM band_summary"

STATE_CHANGE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS) + change("state_summary", "metric, state_name")

BAND_CHANGE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS) + change("band_summary", "metric, band, band_label")

OBSERVED_STATE_MEANS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS) + """
SELECT o.state, o.metric, o.period, o.observed, o.stations, m.value AS modelled
FROM (
  SELECT s.state, n.metric, n.period, avg(n.value) AS observed, count(*) AS stations
  FROM station_normals n JOIN stations s ON s.id = n.id GROUP BY s.state, n.metric, n.period
) o
LEFT JOIN state_names sn ON upper(sn.state) = upper(o.state)
LEFT JOIN state_summary m ON m.state_name = sn.state_name AND m.metric = o.metric AND m.period = o.period"""
