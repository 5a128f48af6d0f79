"""The data behind the dashboard's charts, as DataFrames keyed by value, never by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.operators.normals import monthly_climatology
from elevclim.operators.reshape import periods_to_wide
from elevclim.plans import common
from elevclim.plans.surfaces import band_summary_frame, state_summary_frame
from elevclim.settings import BAND_TOP, BAND_WIDTH
from elevclim.plans.sql_common import (
    CATALOGUE_VIEWS, CELL_VIEWS, DAILY_VIEWS, MODEL_VIEWS, MONTHLY_VIEWS, SUMMARY_VIEWS, wide, with_views,
)


def list_states(spark: SparkSession, root: str) -> DataFrame:
    """State names a user can pick: those whose code has at least one cell, sorted."""
    codes = common.cells(spark, root).select(F.upper("state").alias("_code")).distinct()
    names = common.state_names(spark, root).select(F.upper("state").alias("_code"), "state_name")
    return names.join(codes, "_code", "left_semi").select("state_name").distinct().orderBy("state_name")


def state_trend(spark: SparkSession, root: str, state_name: str = "Maine") -> DataFrame:
    """The five period values of one state (name matched exactly) for each metric."""
    picked = state_summary_frame(spark, root).filter(F.col("state_name") == F.lit(state_name))
    return periods_to_wide(picked, ["metric", "state_name"])


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Twelve months by five periods per metric, nationally, in metric and month order."""
    climatology = monthly_climatology(common.month_normals(spark, root))
    return periods_to_wide(climatology, ["metric", "month"]).orderBy("metric", "month")


def elevation_profile(spark: SparkSession, root: str, top: int = BAND_TOP) -> DataFrame:
    """Band by period table per metric for bands whose upper bound is at most ``top``,
    nationally, in metric and band order."""
    bands = band_summary_frame(spark, root).filter(F.col("band") * BAND_WIDTH <= top)
    return periods_to_wide(bands, ["metric", "band", "band_label"]).orderBy("metric", "band")


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

LIST_STATES_SQL = with_views(CELL_VIEWS) + """
SELECT DISTINCT n.state_name FROM state_names n WHERE upper(n.state) IN (SELECT state FROM cells)
ORDER BY n.state_name"""

STATE_TREND_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS) + wide(
    "(SELECT * FROM state_summary WHERE state_name = 'Maine')", "metric, state_name"
)

SEASONAL_PROFILE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + wide(
    "(SELECT metric, period, month, avg(value) AS value FROM month_normals GROUP BY metric, period, month)",
    "metric, month",
) + " ORDER BY metric, month"

ELEVATION_PROFILE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS) + wide(
    "(SELECT * FROM band_summary WHERE band * 200 <= 4400)", "metric, band, band_label"
) + " ORDER BY metric, band"
