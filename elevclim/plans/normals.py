"""Normals jobs: 20-year station normals, calendar-month normals and national views of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.operators.normals import monthly_climatology as climatology
from elevclim.operators.reshape import first_to_last
from elevclim.plans import common
from elevclim.plans.sql_common import CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, change, with_views


def station_normals(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each station's monthly values per metric and 20-year period: the points the
    elevation lines are fitted on."""
    return common.station_normals(spark, root)


def month_normals(spark: SparkSession, root: str) -> DataFrame:
    """Each station's mean per calendar month within each period, per metric: the table behind
    the seasonal chart, written as the month serving table."""
    return common.save_in_workspace(common.month_normals(spark, root), "month-normals", partition_by="metric")


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """National mean per calendar month and period, per metric, each station counting once."""
    return climatology(common.month_normals(spark, root))


def national_period_means(spark: SparkSession, root: str) -> DataFrame:
    """Per metric and period: the plain mean of the station normals, how many stations and
    their mean elevation."""
    return common.station_normals(spark, root).groupBy("metric", "period").agg(
        F.avg("value").alias("value"),
        F.count(F.lit(1)).alias("stations"),
        F.avg("elevation").alias("mean_elevation"),
    )


def station_period_change(spark: SparkSession, root: str) -> DataFrame:
    """Per station and metric with normals in both the first and the last period: the
    measured change between them."""
    changes = first_to_last(common.station_normals(spark, root), ["metric", "id", "elevation"], require_both=True)
    return changes.select("metric", "id", "elevation", "first_value", "last_value", "change")


def seasonal_change(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month and metric: the change of the national monthly mean from the first
    to the last period."""
    return first_to_last(climatology(common.month_normals(spark, root)), ["metric", "month"]).select(
        "metric", "month", "first_value", "last_value", "change"
    )


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

STATION_NORMALS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + "SELECT * FROM station_normals"

MONTH_NORMALS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + "SELECT * FROM month_normals"

MONTHLY_CLIMATOLOGY_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + """
SELECT metric, period, month, avg(value) AS value FROM month_normals GROUP BY metric, period, month"""

NATIONAL_PERIOD_MEANS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + """
SELECT metric, period, avg(value) AS value, count(*) AS stations, avg(elevation) AS mean_elevation
FROM station_normals GROUP BY metric, period"""

STATION_PERIOD_CHANGE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + """
SELECT metric, id, elevation, first_value, last_value, change FROM (""" + change(
    "station_normals", "metric, id, elevation"
) + """) WHERE first_value IS NOT NULL AND last_value IS NOT NULL"""

SEASONAL_CHANGE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + ", climatology AS (" + """
SELECT metric, period, month, avg(value) AS value FROM month_normals GROUP BY metric, period, month)
""" + change("climatology", "metric, month")
