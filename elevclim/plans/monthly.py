"""Monthly table jobs: publishing, late-reading merges, yearly series and coverage."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elevclim.operators.normals import annual_means, metrics_to_long, with_period
from elevclim.operators.day_sums import StationDaySums, readings_to_sums, sums_to_daily
from elevclim.operators.readings import attach_stations, monthly_rollup, station_keys
from elevclim.plans import common
from elevclim.session import cut_lineage, workspace
from elevclim.settings import METRICS
from elevclim.sources import files, jdbc, schemas, tables
from elevclim.plans.sql_common import CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, with_views

MONTHLY_KEY = ["id", "year", "month"]

# The station ids and elevations that stored tables were built with lie beside their station-day sums.
CATALOGUE_SUFFIX = "_catalogue"


def publish_monthly(spark: SparkSession, daily_path: str, out: str, url: str | None = None,
                    table: str = "monthly", properties: dict | None = None) -> DataFrame:
    """Roll the daily folder at ``daily_path`` up to months, replace the folder ``out`` (one
    subfolder per year) and, given a JDBC ``url``, drop and recreate the database table."""
    monthly = monthly_rollup(files.read_daily(spark, daily_path))
    files.write_partitioned(monthly, out, "year", whole=True)
    stored = files.read_monthly(spark, out)
    if url:
        jdbc.replace_table(stored, url, table, properties)
    return stored


def build_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Daily data of all years rolled up to one row per station and calendar month (mean
    tmax, mean tmin, summed prcp), written as a year-partitioned folder."""
    daily_path = workspace(spark, "daily")
    files.write_daily(common.daily(spark, root), daily_path)
    return publish_monthly(spark, daily_path, workspace(spark, "monthly"))


def monthly_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly table as headerless text and read it back with its fixed schema."""
    out = workspace(spark, "monthly-text")
    files.write_text_table(common.monthly(spark, root), out)
    return spark.read.csv(out, schema=schemas.MONTHLY, header=False, escape='"')


def jdbc_monthly_roundtrip(spark: SparkSession, root: str, url: str, table: str = "monthly",
                           partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Publish the monthly table to a database twice (each write replaces it) and read it
    back in parallel ranges of id."""
    monthly = common.monthly(spark, root)
    jdbc.replace_table(monthly, url, table, properties)
    jdbc.replace_table(monthly, url, table, properties)
    bounds = monthly.agg(F.min("id"), F.max("id")).first()
    lower, upper = (bounds[0] or 0), (bounds[1] or 0)
    return jdbc.read_table_ranges(spark, url, table, "id", lower, upper, partitions, properties)


def build_from_readings(spark: SparkSession, stations: DataFrame, readings: DataFrame, sums_path: str,
                        daily_path: str, monthly_path: str) -> None:
    """Build the station-day sums, the daily and the monthly folder from ``readings``, in place of earlier
    ones, so that :func:`merge_late_readings` can add to them."""
    StationDaySums(spark, sums_path).replace(readings_to_sums(readings))
    rebuild_from_sums(spark, stations, sums_path, daily_path, monthly_path)


def rebuild_from_sums(spark: SparkSession, stations: DataFrame, sums_path: str, daily_path: str,
                      monthly_path: str) -> None:
    """Replace the daily and monthly folders by those of ``stations``, without reading the readings again."""
    files.write_daily(StationDaySums(spark, sums_path).daily(stations), daily_path, whole=True)
    files.write_partitioned(monthly_rollup(files.read_daily(spark, daily_path)), monthly_path, "year", whole=True)
    # Written last: a rebuild that stops midway is done again.
    common.save(station_keys(stations), sums_path.rstrip("/") + CATALOGUE_SUFFIX)


def follow_catalogue(spark: SparkSession, stations: DataFrame, sums_path: str, daily_path: str,
                     monthly_path: str) -> bool:
    """Make the stored tables those of ``stations`` if ids or elevations have changed since they were
    built. Returns whether they had."""
    path, keys = sums_path.rstrip("/") + CATALOGUE_SUFFIX, station_keys(stations)
    if files.path_exists(spark, path):
        stored = spark.read.parquet(path)
        if stored.exceptAll(keys).isEmpty() and keys.exceptAll(stored).isEmpty():
            return False
    rebuild_from_sums(spark, stations, sums_path, daily_path, monthly_path)
    return True


def merge_late_readings(spark: SparkSession, stations: DataFrame, new_readings: DataFrame, sums_path: str,
                        daily_path: str, monthly_path: str, merge_id: str) -> DataFrame:
    """Merge ``new_readings`` into stored daily and monthly folders (year-partitioned) and the
    station-day sums kept at ``sums_path``.

    The new readings become station-day sums that are added to the stored sums, so only the
    new readings and the touched years are read, never the archive of earlier readings. Only
    station-days touched by a new reading get new daily rows and only the station-months
    holding them are rolled up again; every other row of a touched year is kept as stored.
    Folders are replaced year by year through staging copies. ``merge_id`` names this set of new
    readings in a folder name: a retried merge whose staging is complete is replayed, not added again.
    If the catalogue has changed since the tables were built, they are first brought in line with it.
    Returns the monthly table.
    """
    follow_catalogue(spark, stations, sums_path, daily_path, monthly_path)
    sums = StationDaySums(spark, sums_path)
    batch = cut_lineage(readings_to_sums(new_readings))
    touched = attach_stations(batch, stations).select("id", "date", "year", "month")
    years = [r["year"] for r in touched.select("year").distinct().collect()]
    # Also the sums of stations that the catalogue does not list yet: they may join it later.
    sums.merge(batch, merge_id)
    if not years:
        return files.read_monthly(spark, monthly_path)

    touched_days = touched.select("id", "date")
    current = sums.read().filter(F.col("year").isin(years))
    recomputed = sums_to_daily(current, stations).join(touched_days, ["id", "date"], "left_semi")
    old_daily = files.read_daily(spark, daily_path).filter(F.col("year").isin(years))
    new_daily = old_daily.join(touched_days, ["id", "date"], "left_anti").unionByName(recomputed)
    staging = workspace(spark, "daily-merge")
    files.write_daily(new_daily, staging)
    files.write_daily(files.read_daily(spark, staging), daily_path)

    months = touched.select("id", "year", "month").distinct()
    daily_now = files.read_daily(spark, daily_path).filter(F.col("year").isin(years))
    rolled = monthly_rollup(daily_now.join(months, MONTHLY_KEY, "left_semi"))
    old_monthly = files.read_monthly(spark, monthly_path).filter(F.col("year").isin(years))
    new_monthly = old_monthly.join(months, MONTHLY_KEY, "left_anti").unionByName(rolled)
    staging_m = workspace(spark, "monthly-merge")
    files.write_partitioned(new_monthly, staging_m, "year")
    files.write_partitioned(spark.read.parquet(staging_m).select(*schemas.MONTHLY.fieldNames()), monthly_path, "year")
    return files.read_monthly(spark, monthly_path)


def cutoff_micros(text: str) -> int:
    """The instant ``yyyy-MM-dd HH:mm:ss`` in UTC as microseconds."""
    moment = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * 1_000_000


def merge_late_observations(spark: SparkSession, root: str, cutoff: str = "2010-01-01 00:00:00") -> DataFrame:
    """Build the daily, monthly and station-day sum tables from readings loaded before
    ``cutoff`` (UTC), then merge the readings loaded at or after it; both tables end equal to
    a full rebuild from all readings."""
    obs = tables.read_observations(spark, root)
    stations = common.stations(spark, root)
    cut = F.timestamp_micros(F.lit(cutoff_micros(cutoff)))
    early = obs.filter(F.col("loaded_at") < cut)
    late = obs.filter(F.col("loaded_at") >= cut)
    daily_path = workspace(spark, "daily")
    monthly_path = workspace(spark, "monthly")
    sums_path = workspace(spark, "day-sums")
    build_from_readings(spark, stations, early, sums_path, daily_path, monthly_path)
    return merge_late_readings(spark, stations, late, sums_path, daily_path, monthly_path, f"from-{cutoff_micros(cutoff)}")


def station_annual_means(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: the mean of its monthly values of each metric and its month count."""
    return annual_means(common.monthly(spark, root)).select("id", "year", *METRICS, "months")


def national_annual_series(spark: SparkSession, root: str, first_year: int = 1919, last_year: int = 2018) -> DataFrame:
    """National yearly series per metric: the mean of the stations' annual means, each station
    weighing the same, and how many stations stand behind it."""
    annual = annual_means(common.monthly(spark, root)).filter(F.col("year").between(first_year, last_year))
    long = annual.unpivot(["id", "year"], list(METRICS), "metric", "value").filter(F.col("value").isNotNull())
    return long.groupBy("metric", "year").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("stations")
    )


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per kept station, readings or not: the span of its daily record, its daily rows and
    the monthly rows carrying each metric."""
    stations = common.stations(spark, root).select("id", "station_name")
    months = common.daily(spark, root).groupBy(*MONTHLY_KEY).agg(
        F.count(F.lit(1)).alias("days"), *[F.count(m).alias(m) for m in METRICS]
    )
    spans = months.groupBy("id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.sum("days").alias("days"),
        *[F.count_if(F.col(m) > 0).alias(f"{m}_months") for m in METRICS],
    )
    return stations.join(spans, "id", "left").select(
        "id", "station_name", "first_year", "last_year",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        *[F.coalesce(f"{m}_months", F.lit(0)).cast("long").alias(f"{m}_months") for m in METRICS],
    )


def monthly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each station-month's departure from the station's normal for the same calendar month
    and period, per metric."""
    monthly = common.monthly(spark, root)
    long = with_period(metrics_to_long(monthly))
    same_month = Window.partitionBy("metric", "period", "month", "id")
    joined = long.withColumn("normal", F.avg("value").over(same_month))
    return joined.select(
        "metric", "id", "year", "month", "period", "value", "normal",
        (F.col("value") - F.col("normal")).alias("anomaly"),
    )


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

BUILD_MONTHLY_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + "SELECT id, year, month, elevation, tmax, tmin, prcp FROM monthly"

MERGE_LATE_OBSERVATIONS_SQL = BUILD_MONTHLY_SQL

STATION_ANNUAL_MEANS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + """
SELECT id, year, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(prcp) AS prcp, count(*) AS months
FROM monthly GROUP BY id, year"""

NATIONAL_ANNUAL_SERIES_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + """
, annual AS (SELECT id, year, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(prcp) AS prcp FROM monthly GROUP BY id, year)
SELECT metric, year, avg(value) AS value, count(*) AS stations FROM (
  SELECT 'tmax' AS metric, year, tmax AS value FROM annual WHERE tmax IS NOT NULL
  UNION ALL SELECT 'tmin', year, tmin FROM annual WHERE tmin IS NOT NULL
  UNION ALL SELECT 'prcp', year, prcp FROM annual WHERE prcp IS NOT NULL
) WHERE year BETWEEN 1919 AND 2018 GROUP BY metric, year"""

STATION_COVERAGE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + """
SELECT s.id, s.station_name, d.first_year, d.last_year, coalesce(d.days, 0) AS days,
       coalesce(m.tmax_months, 0) AS tmax_months, coalesce(m.tmin_months, 0) AS tmin_months,
       coalesce(m.prcp_months, 0) AS prcp_months
FROM stations s
LEFT JOIN (SELECT id, min(year) AS first_year, max(year) AS last_year, count(*) AS days FROM daily GROUP BY id) d
  ON d.id = s.id
LEFT JOIN (SELECT id, count(tmax) AS tmax_months, count(tmin) AS tmin_months, count(prcp) AS prcp_months
           FROM monthly GROUP BY id) m ON m.id = s.id"""

MONTHLY_ANOMALIES_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS) + """
SELECT l.metric, l.id, l.year, l.month, l.period, l.value, n.value AS normal, l.value - n.value AS anomaly
FROM period_long l JOIN month_normals n
  ON n.metric = l.metric AND n.period = l.period AND n.month = l.month AND n.id = l.id"""
