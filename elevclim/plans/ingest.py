"""Daily ingestion: raw readings of all years to the year-partitioned daily table, the
yearly unit of work, restarts, CSV round trips and the cleaned variant."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.functions.calendar import days_in_month, parse_day
from elevclim.operators.normals import with_period
from elevclim.operators.readings import clean_daily, daily_from_readings, pivot_all_stations, quarantine
from elevclim.plans import common
from elevclim.session import workspace
from elevclim.sources import files, tables
from elevclim.plans.sql_common import CATALOGUE_VIEWS, DAILY_VIEWS, with_views

# Completed years of a daily folder are listed in this table inside the folder's parent.
MANIFEST_SUFFIX = "_years_done"


def quarantine_bad_dates(readings: DataFrame, out: str) -> None:
    """Set aside readings whose date is not a real ``yyyyMMdd`` day, replacing ``out``."""
    bad = readings.filter(parse_day(F.col("date")).isNull())
    bad.write.mode("overwrite").parquet(out)


def write_daily_years(readings: DataFrame, stations: DataFrame, out: str) -> None:
    """Ingest all ``readings`` into ``out``, one folder per year, in place of any earlier table.

    Readings with invalid dates are set aside in ``<out>_bad_dates``. The years are recorded as
    complete beside ``out``. No year counts as complete from the moment the old table is replaced until
    the new one stands, so that a run which stops midway can be finished by :func:`resume_daily`.
    """
    spark = readings.sparkSession
    mark_years_done(spark, out, [], mode="overwrite")
    quarantine_bad_dates(readings, out.rstrip("/") + "_bad_dates")
    files.write_daily(daily_from_readings(readings, stations), out, whole=True)
    mark_years_done(spark, out, [int(y) for y in files.partition_values(spark, out, "year")], mode="overwrite")


def readings_of_years(readings: DataFrame, first: int, last: int) -> DataFrame:
    """Readings whose date text begins with one of these years; the Parquet scan skips the others."""
    return readings.filter((F.col("date") >= f"{first:04d}") & (F.col("date") < f"{last + 1:04d}"))


def ingest_daily(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings of all years to one row per kept station and real day (tmax, tmin in
    degrees C, prcp in tenths of a mm), written in one folder per year and read back."""
    out = workspace(spark, "daily")
    write_daily_years(tables.read_observations(spark, root), common.stations(spark, root), out)
    return files.read_daily(spark, out)


def ingest_archive(spark: SparkSession, paths: str | list[str], stations: DataFrame, out: str) -> DataFrame:
    """Ingest an archive of headerless yearly text files into the daily table at ``out``, in place
    of any earlier table, and read it back."""
    write_daily_years(files.read_observations_csv(spark, paths), stations, out)
    return files.read_daily(spark, out)


def ingest_year(spark: SparkSession, root: str, year: int = 2018, out: str | None = None) -> DataFrame:
    """Ingest one year into its folder of the daily table at ``out`` and return the folder read back.

    The folder is replaced whole, also when the year has no readings; other years stay as they are.
    """
    out = out or workspace(spark, "daily")
    readings = readings_of_years(tables.read_observations(spark, root), year, year)
    daily = daily_from_readings(readings, common.stations(spark, root)).filter(F.col("year") == year)
    daily.drop("year").write.mode("overwrite").parquet(f"{out}/year={year}")
    return files.read_daily(spark, out).filter(F.col("year") == year)


def _done_years(spark: SparkSession, manifest: str) -> set[int]:
    """The years recorded in ``manifest``; none if it is missing."""
    if not files.path_exists(spark, manifest):
        return set()
    return {r["year"] for r in spark.read.parquet(manifest).select("year").distinct().collect()}


def resume_daily(spark: SparkSession, root: str, out: str, years_at_once: int = 20) -> DataFrame:
    """Finish an interrupted ingestion into ``out`` so that it equals one complete run.

    Years recorded beside ``out`` are complete and left untouched. The others are written in groups
    of ``years_at_once`` calendar years, each recorded when it is written, so that another stop loses
    one group at most. Dynamic partition overwrite discards partly written year folders. Running
    again on a complete output writes nothing.
    """
    readings = tables.read_observations(spark, root)
    day = parse_day(F.col("date"))
    present = {r[0] for r in readings.select(F.year(day)).distinct().collect() if r[0] is not None}
    todo = sorted(present - _done_years(spark, out.rstrip("/") + MANIFEST_SUFFIX))
    stations = common.stations(spark, root)
    for _, group in groupby(todo, lambda year: year // years_at_once):
        years = list(group)
        daily = daily_from_readings(readings_of_years(readings, years[0], years[-1]), stations)
        files.write_daily(daily.filter(F.col("year").isin(years)), out)
        mark_years_done(spark, out, years)
    return files.read_daily(spark, out)


def mark_years_done(spark: SparkSession, out: str, years: list[int], mode: str = "append") -> None:
    """Record ``years`` of the daily folder ``out`` as complete."""
    manifest = out.rstrip("/") + MANIFEST_SUFFIX
    spark.createDataFrame([(y,) for y in sorted(years)], "year int").coalesce(1).write.mode(mode).parquet(manifest)


def daily_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily table as headerless CSV, one folder per year with all eight columns,
    replace one year in place, and read every year back with the fixed schema."""
    out = workspace(spark, "daily-csv")
    files.write_daily(common.daily(spark, root), out, fmt="csv")
    written = files.partition_values(spark, out, files.YEAR_FOLDER)
    if written:
        last = max(int(v) for v in written)
        readings = readings_of_years(tables.read_observations(spark, root), last, last)
        again = daily_from_readings(readings, common.stations(spark, root))
        files.write_daily(again.filter(F.col("year") == last), out, fmt="csv")
    return files.read_daily(spark, out, fmt="csv")


def pivot_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of every station worldwide as one row per station and date text with tmax,
    tmin and prcp, before any station or date filter, plus the country prefix."""
    return pivot_all_stations(tables.read_observations(spark, root))


def observation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings that fail validation, each with its first failing check (bad_date,
    unknown_station, missing_value, flagged, copy), written to their own folder."""
    rejected = quarantine(tables.read_observations(spark, root), common.stations(spark, root))
    return common.save_in_workspace(rejected, "quarantine", partition_by="reason")


def daily_clean(spark: SparkSession, root: str) -> DataFrame:
    """Daily table from validated readings only, the latest correction of each reading
    superseding earlier versions."""
    return clean_daily(tables.read_observations(spark, root), common.stations(spark, root))


def month_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per station-month: its calendar length, its daily rows and the days carrying each metric."""
    daily = common.daily(spark, root)
    per_month = daily.groupBy("id", "year", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.count("tmax").alias("tmax_days"),
        F.count("tmin").alias("tmin_days"),
        F.count("prcp").alias("prcp_days"),
    )
    return per_month.select(
        "id", "year", "month", days_in_month(F.col("year"), F.col("month")).alias("days_in_month"),
        "days", "tmax_days", "tmin_days", "prcp_days",
    )


def approx_daily_percentiles(spark: SparkSession, root: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each station's daily tmax per period.

    ``percentile_approx`` keeps a mergeable sketch per group, so a station with a very long
    record is summarized in partial aggregates before the shuffle; rank error <= 1/accuracy.
    There is one sketch per station and period, so the default keeps them small (0.1% rank
    error, ten times inside a 1% bound).
    """
    daily = common.daily(spark, root).filter(F.col("tmax").isNotNull())
    daily = with_period(daily)
    q = F.percentile_approx("tmax", [0.1, 0.5, 0.9], accuracy)
    per = daily.groupBy("id", "period").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
    return per.select(
        "id", "period", "days",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


# Reference SQL (DuckDB) for the exact jobs above, over the input tables as views.

INGEST_DAILY_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS) + "SELECT * FROM daily"

INGEST_YEAR_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS) + "SELECT * FROM daily WHERE year = 2018"

DAILY_CSV_ROUNDTRIP_SQL = INGEST_DAILY_SQL

PIVOT_READINGS_SQL = """
SELECT station_name, date,
       avg(CASE WHEN data_type = 'TMAX' THEN data END) / 10 AS tmax,
       avg(CASE WHEN data_type = 'TMIN' THEN data END) / 10 AS tmin,
       avg(CASE WHEN data_type = 'PRCP' THEN data END) AS prcp,
       substring(station_name, 1, 2) AS country
FROM observations GROUP BY station_name, date"""

_READING_COLUMNS = "station_name, date, data_type, data, m_flag, q_flag, s_flag, obs_time, loaded_at"

OBSERVATION_QUARANTINE_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS) + f"""
, checked AS (
  SELECT r.*,
         CASE WHEN r.day IS NULL THEN 'bad_date'
              WHEN r.station_name NOT IN (SELECT station_name FROM stations) THEN 'unknown_station'
              WHEN r.data IS NULL OR r.data = -9999 THEN 'missing_value'
              WHEN r.q_flag IS NOT NULL THEN 'flagged' END AS reason
  FROM readings r
)
SELECT {_READING_COLUMNS}, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT {_READING_COLUMNS}, 'copy' FROM (
  SELECT *, row_number() OVER (PARTITION BY {_READING_COLUMNS}) AS copy_no FROM checked WHERE reason IS NULL
) WHERE copy_no > 1"""

DAILY_CLEAN_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS) + f"""
, valid AS (
  SELECT DISTINCT {_READING_COLUMNS}, day FROM readings
  WHERE day IS NOT NULL AND station_name IN (SELECT station_name FROM stations)
    AND data IS NOT NULL AND data <> -9999 AND q_flag IS NULL
), latest AS (
  SELECT station_name, day, data_type, avg(data) AS value FROM (
    SELECT *, max(loaded_at) OVER (PARTITION BY station_name, day, data_type) AS newest FROM valid
  ) WHERE loaded_at = newest GROUP BY station_name, day, data_type
)
SELECT s.id, l.day AS date, s.elevation,
       max(CASE WHEN l.data_type = 'TMAX' THEN l.value END) / 10 AS tmax,
       max(CASE WHEN l.data_type = 'TMIN' THEN l.value END) / 10 AS tmin,
       max(CASE WHEN l.data_type = 'PRCP' THEN l.value END) AS prcp,
       CAST(year(l.day) AS INTEGER) AS year, CAST(month(l.day) AS INTEGER) AS month
FROM latest l JOIN stations s ON s.station_name = l.station_name
GROUP BY s.id, l.day, s.elevation"""

MONTH_COMPLETENESS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS) + """
SELECT id, year, month, CAST(day(last_day(make_date(year, month, 1))) AS INTEGER) AS days_in_month,
       count(*) AS days, count(tmax) AS tmax_days, count(tmin) AS tmin_days, count(prcp) AS prcp_days
FROM daily GROUP BY id, year, month"""
