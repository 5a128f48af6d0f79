"""Reports over the raw readings: repeats, inventory, flags, arrival lag, station counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.functions.calendar import MICROS_PER_DAY, day_start_micros, parse_day
from elevclim.settings import MISSING_VALUE
from elevclim.sources import tables
from elevclim.plans.sql_common import READING_VIEWS, with_views

READING_KEY = ["station_name", "date", "data_type"]


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every station, day text and element with more than one reading, how many, how many
    distinct values, their range and the first and last load time.

    Two aggregates with map-side partial aggregation: per distinct value first, then per key,
    so a key with very many readings is reduced before it is shuffled.
    """
    obs = tables.read_observations(spark, root).select(*READING_KEY, "data", "loaded_at")
    per_value = obs.groupBy(*READING_KEY, "data").agg(
        F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")
    )
    per_key = per_value.groupBy(*READING_KEY).agg(
        F.sum("_n").alias("readings"),
        F.count("data").alias("distinct_values"),
        F.min("data").alias("min_value"),
        F.max("data").alias("max_value"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
    )
    return per_key.filter(F.col("readings") > 1).select(
        *READING_KEY,
        F.col("readings").cast("long").alias("readings"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
        "min_value", "max_value", "first_loaded", "last_loaded",
    )


def element_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per station code and element (valid days only): first and last year, readings and
    distinct days, for known and unknown stations alike."""
    obs = tables.read_observations(spark, root).select("station_name", "data_type", "date")
    dated = obs.withColumn("day", parse_day(F.col("date"))).filter(F.col("day").isNotNull())
    per_day = dated.groupBy("station_name", "data_type", "day").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("station_name", "data_type").agg(
        F.min(F.year("day")).alias("first_year"),
        F.max(F.year("day")).alias("last_year"),
        F.sum("_n").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("days"),
    )


def quality_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings per element and quality flag (NULL = passed) with NULL and sentinel counts and
    the range of the other values: what the unflagged averages absorb."""
    obs = tables.read_observations(spark, root).select("data_type", "q_flag", "data")
    usable = F.when(F.col("data") != MISSING_VALUE, F.col("data"))
    return obs.groupBy("data_type", "q_flag").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("data").isNull()).alias("null_values"),
        F.count_if(F.col("data") == MISSING_VALUE).alias("sentinel_values"),
        F.min(usable).alias("min_value"),
        F.max(usable).alias("max_value"),
    )


def arrival_lag_by_year(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Per observation year: readings, readings loaded more than ``late_days`` days after
    00:00 UTC of their day, their share and the longest lag in whole days."""
    obs = tables.read_observations(spark, root).select("date", "loaded_at")
    dated = obs.withColumn("day", parse_day(F.col("date"))).filter(F.col("day").isNotNull())
    lag = F.unix_micros("loaded_at") - day_start_micros(F.col("day"))
    per_year = dated.groupBy(F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lag > late_days * MICROS_PER_DAY).alias("late_readings"),
        F.max(lag).alias("_max_lag"),
    )
    return per_year.select(
        "year", "readings", "late_readings",
        (F.col("late_readings") / F.col("readings")).alias("late_share"),
        F.floor(F.col("_max_lag") / F.lit(MICROS_PER_DAY)).cast("long").alias("max_lag_days"),
    )


def approx_distinct_stations_by_year(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per observation year: a HyperLogLog++ estimate of distinct station codes (relative
    standard deviation ``rsd``) and the exact reading count."""
    obs = tables.read_observations(spark, root).select("station_name", "date")
    dated = obs.withColumn("day", parse_day(F.col("date"))).filter(F.col("day").isNotNull())
    return dated.groupBy(F.year("day").alias("year")).agg(
        F.approx_count_distinct("station_name", rsd).cast("double").alias("stations_estimate"),
        F.count(F.lit(1)).alias("readings"),
    )


# Reference SQL (DuckDB) for the exact jobs above, over the input tables as views.

DUPLICATE_READINGS_SQL = """
SELECT station_name, date, data_type, count(*) AS readings, count(DISTINCT data) AS distinct_values,
       min(data) AS min_value, max(data) AS max_value,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM observations GROUP BY station_name, date, data_type HAVING count(*) > 1"""

ELEMENT_INVENTORY_SQL = with_views(READING_VIEWS) + """
SELECT station_name, data_type, CAST(min(year(day)) AS INTEGER) AS first_year,
       CAST(max(year(day)) AS INTEGER) AS last_year, count(*) AS readings, count(DISTINCT day) AS days
FROM readings WHERE day IS NOT NULL GROUP BY station_name, data_type"""

QUALITY_FLAG_SUMMARY_SQL = """
SELECT data_type, q_flag, count(*) AS readings, count(*) FILTER (WHERE data IS NULL) AS null_values,
       count(*) FILTER (WHERE data = -9999) AS sentinel_values,
       min(data) FILTER (WHERE data <> -9999) AS min_value, max(data) FILTER (WHERE data <> -9999) AS max_value
FROM observations GROUP BY data_type, q_flag"""

ARRIVAL_LAG_BY_YEAR_SQL = with_views(READING_VIEWS) + """
SELECT year, readings, late_readings, late_readings / readings AS late_share,
       CAST(floor(max_lag / 86400000000) AS BIGINT) AS max_lag_days
FROM (
  SELECT CAST(year(day) AS INTEGER) AS year, count(*) AS readings,
         count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(CAST(day AS TIMESTAMP)) > 30 * 86400000000)
           AS late_readings,
         max(epoch_us(loaded_at) - epoch_us(CAST(day AS TIMESTAMP))) AS max_lag
  FROM readings WHERE day IS NOT NULL GROUP BY 1
)"""
