"""Monthly data to long metric rows, 20-year station normals and calendar-month normals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elevclim.functions.calendar import in_periods, period_of
from elevclim.settings import METRICS, PERIODS


def metrics_to_long(monthly: DataFrame, metrics=METRICS, keys=("id", "year", "month", "elevation")) -> DataFrame:
    """One row per monthly row and non-null metric: ``metric``, ``value``. All metrics are then
    handled by one plan instead of one query per metric."""
    long = monthly.unpivot(list(keys), list(metrics), "metric", "value")
    return long.filter(F.col("value").isNotNull())


def with_period(long: DataFrame, periods=PERIODS) -> DataFrame:
    """Keeps rows inside a period and adds the period label of ``year``.

    The filter is a plain range test on ``year``, so Spark pushes it below the daily and
    monthly aggregates to the scan and never evaluates the label chain there.
    """
    return long.filter(in_periods(F.col("year"), periods)).withColumn("period", period_of(F.col("year"), periods))


def station_normals(monthly: DataFrame, periods=PERIODS, metrics=METRICS) -> DataFrame:
    """Plain mean of each station's non-null monthly values per metric and period.

    Every month weighs the same, so prcp is a mean monthly total. A station without a value
    in a period is absent for that metric and period.
    """
    long = with_period(metrics_to_long(monthly, metrics), periods)
    return long.groupBy("metric", "period", "id", "elevation").agg(F.avg("value").alias("value")).select(
        "metric", "period", "id", "elevation", "value"
    )


def month_normals(monthly: DataFrame, periods=PERIODS, metrics=METRICS) -> DataFrame:
    """Mean of a station's non-null values of one calendar month within a period, per metric."""
    long = with_period(metrics_to_long(monthly, metrics), periods)
    return long.groupBy("metric", "period", "month", "id").agg(F.avg("value").alias("value")).select(
        "metric", "period", "month", "id", "value"
    )


def monthly_climatology(normals_by_month: DataFrame) -> DataFrame:
    """National mean per metric, period and month, each station counting once."""
    return normals_by_month.groupBy("metric", "period", "month").agg(F.avg("value").alias("value"))


def annual_means(monthly: DataFrame, metrics=METRICS) -> DataFrame:
    """Per station and year: the mean of its non-null monthly values of each metric and the
    number of monthly rows."""
    return monthly.groupBy("id", "year").agg(
        *[F.avg(m).alias(m) for m in metrics], F.count(F.lit(1)).alias("months")
    )
