"""Station catalogue jobs: the station table and reports about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.functions.bands import band_label, elevation_band
from elevclim.functions.calendar import parse_day
from elevclim.operators.quality import assert_constraints
from elevclim.operators.stations import catalogue_rejections
from elevclim.plans import common
from elevclim.session import workspace
from elevclim.sources import jdbc, tables
from elevclim.plans.sql_common import CATALOGUE_VIEWS, DAILY_VIEWS, with_views

# Column limits of the station table as the database declares them.
STATION_RULES = dict(
    unique=["station_name"],
    not_null=["id", "station_name", "latitude", "longitude", "elevation", "state", "name"],
    max_length={"station_name": 20, "state": 20, "name": 100},
)


# Declared column types of the database station table.
STATION_COLUMN_TYPES = "station_name VARCHAR(20), state VARCHAR(20), name VARCHAR(100)"


def publish_stations(spark: SparkSession, root: str, out: str, url: str | None = None,
                     table: str = "stations", properties: dict | None = None) -> DataFrame:
    """Build the station table, check its rules, replace the table at ``out`` and the report of
    rejected catalogue lines beside it (``<out>_rejected``), and, given a JDBC ``url``, replace
    the database station table with declared column types. Returns the table."""
    checked = common.save_in_workspace(common.stations(spark, root), "checked-stations")
    assert_constraints(checked, **STATION_RULES)
    stored = common.save(checked, out)
    common.save(catalogue_rejections(tables.read_station_lines(spark, root)), out.rstrip("/") + "_rejected")
    if url:
        jdbc.replace_table(stored, url, table, properties, column_types=STATION_COLUMN_TYPES)
    return stored


def build_stations(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width catalogue text to the table of kept contiguous-US stations, numbered 1..n
    in code order: the dimension every later job joins to."""
    return publish_stations(spark, root, workspace(spark, "stations"))


def catalogue_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct catalogue line that yields no station, with the first check it fails
    (unparsable, not_us, state, elevation, name, conflict) and how often the text occurs."""
    return catalogue_rejections(tables.read_station_lines(spark, root))


def stations_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state code: how many kept stations and at what elevations, with the state name."""
    per_state = common.stations(spark, root).groupBy("state").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("elevation").alias("mean_elevation"),
        F.min("elevation").alias("min_elevation"),
        F.max("elevation").alias("max_elevation"),
    )
    names = common.state_names(spark, root).select(F.upper("state").alias("_code"), "state_name")
    joined = per_state.join(names, F.upper(per_state["state"]) == names["_code"], "left")
    return joined.select("state", "state_name", "stations", "mean_elevation", "min_elevation", "max_elevation")


def stations_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Kept stations per 200 m elevation band, to compare with where the cells lie."""
    band = elevation_band(F.col("elevation"))
    per_band = common.stations(spark, root).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("stations"), F.avg("elevation").alias("mean_elevation")
    )
    return per_band.select("band", band_label(F.col("band")).alias("band_label"), "stations", "mean_elevation")


def unmatched_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station codes found in the readings but not in the station table, why they are
    missing ('filtered' when the catalogue lists the code, else 'not_in_catalogue'), with
    their reading count and first and last valid day."""
    obs = tables.read_observations(spark, root).select("station_name", "date")
    kept = common.stations(spark, root).select("station_name")
    unknown = obs.join(kept, "station_name", "left_anti")
    day = parse_day(F.col("date"))
    per_code = unknown.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("readings"), F.min(day).alias("first_date"), F.max(day).alias("last_date")
    )
    listed = (
        tables.read_station_lines(spark, root)
        .select(F.trim(F.substring("value", 1, 11)).alias("station_name"))
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    joined = per_code.join(listed, "station_name", "left")
    reason = F.when(F.col("_listed"), F.lit("filtered")).otherwise(F.lit("not_in_catalogue"))
    return joined.select("station_name", reason.alias("reason"), "readings", "first_date", "last_date")


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

BUILD_STATIONS_SQL = with_views(CATALOGUE_VIEWS) + "SELECT * FROM stations"

CATALOGUE_QUALITY_REPORT_SQL = with_views(CATALOGUE_VIEWS) + """
SELECT r.value, r.reason, c.copies
FROM (
  SELECT value,
         CASE WHEN reason IS NULL AND station_name IN (
                SELECT station_name FROM candidates GROUP BY station_name HAVING count(*) > 1)
              THEN 'conflict' ELSE reason END AS reason
  FROM screened
) r
JOIN (SELECT value, count(*) AS copies FROM station_lines GROUP BY value) c ON c.value = r.value
WHERE r.reason IS NOT NULL"""

STATIONS_PER_STATE_SQL = with_views(CATALOGUE_VIEWS) + """
SELECT s.state, n.state_name, count(*) AS stations, avg(s.elevation) AS mean_elevation,
       min(s.elevation) AS min_elevation, max(s.elevation) AS max_elevation
FROM stations s LEFT JOIN state_names n ON upper(n.state) = upper(s.state)
GROUP BY s.state, n.state_name"""

STATIONS_BY_BAND_SQL = with_views(CATALOGUE_VIEWS) + """
SELECT band,
       CASE WHEN band = 1 THEN '0-200' ELSE CAST(200 * (band - 1) + 1 AS VARCHAR) || '-' || CAST(200 * band AS VARCHAR) END
         AS band_label,
       stations, mean_elevation
FROM (SELECT CAST(ceil(elevation / 200) AS INTEGER) AS band, count(*) AS stations, avg(elevation) AS mean_elevation
      FROM stations GROUP BY 1)"""

UNMATCHED_STATIONS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS) + """
SELECT r.station_name,
       CASE WHEN r.station_name IN (SELECT trim(substring(value, 1, 11)) FROM station_lines)
            THEN 'filtered' ELSE 'not_in_catalogue' END AS reason,
       count(*) AS readings, min(r.day) AS first_date, max(r.day) AS last_date
FROM readings r
WHERE r.station_name NOT IN (SELECT station_name FROM stations)
GROUP BY r.station_name"""
