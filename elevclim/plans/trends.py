"""Measured views beside the modelled ones: station trends, state seasonal profiles and the
national line checked band by band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.functions.bands import band_label, elevation_band
from elevclim.operators.normals import annual_means
from elevclim.operators.regression import with_prediction
from elevclim.operators.reshape import periods_to_wide
from elevclim.plans import common
from elevclim.plans.sql_common import CATALOGUE_VIEWS, DAILY_VIEWS, MODEL_VIEWS, MONTHLY_VIEWS, wide, with_views
from elevclim.settings import METRICS, PERIODS


def station_warming_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per station and metric: the least-squares trend of its annual means over the analysis
    years, per decade, with the number of years and their span. A station with one year has
    no trend (NULL)."""
    first, last = PERIODS[0][0], PERIODS[-1][1]
    annual = annual_means(common.monthly(spark, root)).filter(F.col("year").between(first, last))
    long = annual.unpivot(["id", "year"], list(METRICS), "metric", "value").filter(F.col("value").isNotNull())
    x = F.col("year").cast("double")
    return long.groupBy("id", "metric").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.regr_slope("value", x) * 10).alias("per_decade"),
        F.regr_r2("value", x).alias("r2"),
    )


def state_warming_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue state and metric: how many stations have a measured trend and the mean,
    smallest and largest of their trends per decade, to compare measured change across states."""
    rates = station_warming_rates(spark, root).filter(F.col("per_decade").isNotNull())
    stations = common.stations(spark, root).select("id", "state")
    return rates.join(stations, "id").groupBy("state", "metric").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("per_decade").alias("mean_per_decade"),
        F.min("per_decade").alias("min_per_decade"),
        F.max("per_decade").alias("max_per_decade"),
    )


def state_seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Twelve months by five periods per catalogue state and metric: the mean of the month
    normals of the state's stations, each station counting once."""
    stations = common.stations(spark, root).select("id", "state")
    per_state = (
        common.month_normals(spark, root).join(stations, "id")
        .groupBy("state", "metric", "period", "month").agg(F.avg("value").alias("value"))
    )
    return periods_to_wide(per_state, ["state", "metric", "month"])


def band_station_normals(spark: SparkSession, root: str) -> DataFrame:
    """Per 200 m band of station elevation, metric and period: the mean measured normal of the
    band's stations beside the mean of the national line's predictions for them."""
    normals = common.station_normals(spark, root)
    scored = with_prediction(normals, common.models(spark, root), ["metric", "period"])
    band = elevation_band(F.col("elevation"))
    per_band = scored.groupBy(band.alias("band"), "metric", "period").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("value").alias("observed"),
        F.avg("predicted").alias("modelled"),
    )
    return per_band.select(
        "band", band_label(F.col("band")).alias("band_label"), "metric", "period", "stations", "observed", "modelled"
    )


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

STATION_WARMING_RATES_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + """
, annual AS (SELECT id, year, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(prcp) AS prcp FROM monthly GROUP BY id, year),
long AS (
  SELECT id, year, 'tmax' AS metric, tmax AS value FROM annual WHERE tmax IS NOT NULL
  UNION ALL SELECT id, year, 'tmin', tmin FROM annual WHERE tmin IS NOT NULL
  UNION ALL SELECT id, year, 'prcp', prcp FROM annual WHERE prcp IS NOT NULL
)
SELECT id, metric, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN min(year) < max(year) THEN regr_slope(value, CAST(year AS DOUBLE)) * 10 END AS per_decade,
       CASE WHEN min(year) < max(year) THEN regr_r2(value, CAST(year AS DOUBLE)) END AS r2
FROM long WHERE year BETWEEN 1919 AND 2018 GROUP BY id, metric"""

STATE_WARMING_RATES_SQL = (
    "SELECT s.state, r.metric, count(*) AS stations, avg(r.per_decade) AS mean_per_decade,"
    " min(r.per_decade) AS min_per_decade, max(r.per_decade) AS max_per_decade"
    " FROM (" + STATION_WARMING_RATES_SQL + ") r"
    " JOIN (" + with_views(CATALOGUE_VIEWS) + "SELECT id, state FROM stations) s ON s.id = r.id"
    " WHERE r.per_decade IS NOT NULL GROUP BY s.state, r.metric"
)

STATE_SEASONAL_PROFILE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + wide(
    "(SELECT s.state, n.metric, n.period, n.month, avg(n.value) AS value"
    " FROM month_normals n JOIN stations s ON s.id = n.id GROUP BY s.state, n.metric, n.period, n.month)",
    "state, metric, month",
)

BAND_STATION_NORMALS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS) + """
SELECT band,
       CASE WHEN band = 1 THEN '0-200' ELSE CAST(200 * (band - 1) + 1 AS VARCHAR) || '-' || CAST(200 * band AS VARCHAR) END
         AS band_label,
       metric, period, stations, observed, modelled
FROM (
  SELECT CAST(ceil(s.elevation / 200) AS INTEGER) AS band, s.metric, s.period, count(*) AS stations,
         avg(s.value) AS observed, avg(s.elevation * m.slope + m.intercept) AS modelled
  FROM station_normals s JOIN models m ON m.metric = s.metric AND m.period = s.period
  GROUP BY 1, 2, 3
)"""
