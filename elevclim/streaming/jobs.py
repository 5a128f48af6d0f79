"""Streaming jobs: arrivals per day, the daily table kept current, monthly rows with a cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.functions.calendar import MICROS_PER_DAY, day_start_micros, parse_day
from elevclim.operators.readings import attach_stations, monthly_rollup
from elevclim.plans import common
from elevclim.session import workspace
from elevclim.sources import schemas
from elevclim.streaming.state import StationDaySums, day_sums, path_exists, reading_stream, sums_to_daily
from elevclim.plans.sql_common import CATALOGUE_VIEWS, DAILY_VIEWS, READING_VIEWS, with_views


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop. Progress is kept in
    ``checkpoint``, so a restart resumes after the last committed batch."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def arrival_day(col: str = "loaded_at") -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def count_arrivals(spark: SparkSession, folder: str, out: str, late_days: int = 30,
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream the readings of ``folder`` and count, per UTC day of arrival, the readings, the
    distinct stations and the readings loaded more than ``late_days`` after their day.

    Each batch stores its counts and its distinct (day, station) pairs under its batch id;
    the result adds the counts and counts the distinct pairs over all batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        day = parse_day(F.col("date"))
        lag = F.unix_micros("loaded_at") - day_start_micros(day)
        tagged = batch.select(
            arrival_day().alias("arrival_day"),
            "station_name",
            (day.isNotNull() & (lag > late_days * MICROS_PER_DAY)).alias("_late"),
        )
        counts = tagged.groupBy("arrival_day").agg(
            F.count(F.lit(1)).alias("readings"), F.count_if("_late").alias("late_readings")
        )
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")
        tagged.select("arrival_day", "station_name").distinct().write.mode("overwrite").parquet(
            f"{out}/stations/batch_id={batch_id}"
        )

    run_to_end(reading_stream(spark, folder, files_per_batch=files_per_batch), handle, f"{out}/_checkpoint")
    if not path_exists(spark, f"{out}/counts"):
        return spark.createDataFrame([], "arrival_day date, readings bigint, stations bigint, late_readings bigint")
    counts = spark.read.parquet(f"{out}/counts").groupBy("arrival_day").agg(
        F.sum("readings").alias("readings"), F.sum("late_readings").alias("late_readings")
    )
    stations = (
        spark.read.parquet(f"{out}/stations").select("arrival_day", "station_name").distinct()
        .groupBy("arrival_day").agg(F.count(F.lit(1)).alias("stations"))
    )
    return counts.join(stations, "arrival_day").select(
        "arrival_day", F.col("readings").cast("long"), F.col("stations").cast("long"),
        F.col("late_readings").cast("long"),
    )


def stream_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day: readings, distinct stations and late readings, from the readings
    table read as a stream."""
    return count_arrivals(spark, root, workspace(spark, "arrivals"))


def upsert_daily(spark: SparkSession, folder: str, stations: DataFrame, out: str,
                 files_per_batch: int | None = None, folders: Sequence[str] = ("year",)) -> DataFrame:
    """Keep a daily table current from the readings of ``folder`` arriving as a stream.

    Each batch's readings on real days become station-day sums that are
    upserted into the stored sums, so late readings and corrections update their day however
    late they come. ``folders`` is the layout of the stored sums (see :class:`StationDaySums`).
    Returns the daily table after everything available was processed.
    """
    sums = StationDaySums(spark, out, folders)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("day", parse_day(F.col("date"))).filter(F.col("day").isNotNull())
        sums.merge(day_sums(dated), batch_id)

    run_to_end(reading_stream(spark, folder, files_per_batch=files_per_batch), handle, f"{out}/_checkpoint")
    return sums.daily(stations).select(*schemas.DAILY.fieldNames())


def stream_daily_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The daily table kept current from the readings table read as a stream."""
    return upsert_daily(spark, root, common.stations(spark, root), workspace(spark, "daily-stream"))


def month_close(day: F.Column) -> F.Column:
    """Microseconds at 00:00 UTC on the first day of the second month after ``day``'s month:
    readings of the month must arrive before it."""
    return day_start_micros(F.add_months(F.trunc(day, "month"), 2))


def monthly_with_cutoff(spark: SparkSession, folder: str, stations: DataFrame, out: str,
                        files_per_batch: int | None = None, folders: Sequence[str] = ("year",)) -> DataFrame:
    """Monthly rows from streamed readings, closed a month after the month ends.

    A reading counts only when it arrives before its month closes; later readings are
    written to ``<out>/too_late`` and change nothing. After each batch, months that closed
    before the latest arrival seen so far are emitted to ``<out>/closed``: those that have closed
    since the batch before, and those that this batch adds readings to. The last emission of a
    month holds (see :func:`closed_months`). ``folders`` is the layout of the stored sums (see
    :class:`StationDaySums`). Returns the monthly rows of all counting readings once everything available was processed.
    """
    sums = StationDaySums(spark, out, folders)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("day", parse_day(F.col("date"))).filter(F.col("day").isNotNull())
        kept = attach_stations(dated, stations)
        in_time = F.unix_micros("loaded_at") < month_close(F.col("day"))
        kept.filter(~in_time).drop("day", "id", "elevation").write.mode("overwrite").parquet(
            f"{out}/too_late/batch_id={batch_id}"
        )
        added = day_sums(dated.filter(in_time))
        sums.merge(added, batch_id)
        latest = batch.agg(F.max(F.unix_micros("loaded_at")).alias("m")).first()["m"]
        marks = f"{out}/progress"
        spark.createDataFrame([(batch_id, latest)], "batch_id long, latest long").write.mode("overwrite").parquet(
            f"{marks}/batch_id={batch_id}"
        )
        before = spark.read.parquet(marks).filter(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        known = [v for v in (before, latest) if v is not None]
        seen = max(known) if known else None
        current = sums.read()
        if seen is None or current is None:
            return
        touched = added.select("station_name", "year", "month").distinct().withColumn("touched", F.lit(True))
        closes = month_close(F.make_date("year", "month", F.lit(1)))
        # Read only the year folders in which months can have closed or changed.
        last_year = datetime.fromtimestamp(seen / 1e6, tz=timezone.utc).year
        first_year = datetime.fromtimestamp(before / 1e6, tz=timezone.utc).year - 1 if before is not None else 0
        changed = [r["year"] for r in touched.select("year").distinct().collect()]
        years = F.col("year").between(first_year, last_year) | F.col("year").isin(changed)
        newly = closes > F.lit(before) if before is not None else F.lit(True)
        closed = (
            current.filter(years & (closes <= F.lit(seen)))
            .join(touched, ["station_name", "year", "month"], "left")
            .filter(newly | F.col("touched"))
        )
        monthly_rollup(sums_to_daily(closed, stations)).write.mode("overwrite").parquet(f"{out}/closed/batch_id={batch_id}")

    run_to_end(reading_stream(spark, folder, files_per_batch=files_per_batch), handle, f"{out}/_checkpoint")
    return monthly_rollup(sums.daily(stations)).select(*schemas.MONTHLY.fieldNames())


def closed_months(spark: SparkSession, out: str) -> DataFrame:
    """The months that :func:`monthly_with_cutoff` has closed, each as last emitted."""
    emitted = spark.read.parquet(f"{out}/closed")
    last = F.max_by(F.struct(*schemas.MONTHLY.fieldNames()), "batch_id").alias("last")
    return emitted.groupBy("id", "year", "month").agg(last).select("last.*")


def stream_monthly_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rows of the readings table read as a stream, each month closed one month
    after it ends; readings arriving later are reported, not counted."""
    return monthly_with_cutoff(spark, root, common.stations(spark, root), workspace(spark, "monthly-stream"))


def count_late_readings(spark: SparkSession, folder: str, stations: DataFrame, out: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream the readings of ``folder`` and sum up, per UTC day of arrival and element, those of the
    stations that arrived after their month had closed: how many, and how many days after the close.

    Each batch stores its counts, sums and maxima under its batch id, so a replayed batch replaces its own.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("day", parse_day(F.col("date"))).filter(F.col("day").isNotNull())
        lag = F.unix_micros("loaded_at") - month_close(F.col("day"))
        late = attach_stations(dated, stations).withColumn("lag", lag).filter("lag >= 0")
        late.groupBy(arrival_day().alias("arrival_day"), "data_type").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("lag").cast("decimal(38,0)")).alias("total"), F.max("lag").alias("most")
        ).write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")

    run_to_end(reading_stream(spark, folder, files_per_batch=files_per_batch), handle, f"{out}/_checkpoint")
    if not path_exists(spark, f"{out}/late"):
        return spark.createDataFrame([], "arrival_day date, data_type string, late_readings bigint, "
                                         "mean_days_late double, max_days_late double")
    return spark.read.parquet(f"{out}/late").groupBy("arrival_day", "data_type").agg(
        F.sum("n").alias("late_readings"),
        (F.sum("total").cast("double") / F.sum("n") / MICROS_PER_DAY).alias("mean_days_late"),
        (F.max("most") / MICROS_PER_DAY).alias("max_days_late"),
    )


def stream_late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """What the monthly cutoff leaves out: late readings per arrival day and element."""
    return count_late_readings(spark, root, common.stations(spark, root), workspace(spark, "late-readings"))


# Reference SQL (DuckDB) for the final results of the streaming jobs, over the input tables.

STREAM_DAILY_UPSERT_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS) + "SELECT * FROM daily"

STREAM_ARRIVALS_BY_DAY_SQL = with_views(READING_VIEWS) + """
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) AS DATE) AS arrival_day,
       count(*) AS readings, count(DISTINCT station_name) AS stations,
       count(*) FILTER (WHERE day IS NOT NULL AND epoch_us(loaded_at) - epoch_us(CAST(day AS TIMESTAMP)) > 30 * 86400000000)
         AS late_readings
FROM readings GROUP BY 1"""

STREAM_LATE_READING_REPORT_SQL = with_views(CATALOGUE_VIEWS, READING_VIEWS) + """
, lags AS (
  SELECT r.data_type, r.loaded_at,
         epoch_us(r.loaded_at) - epoch_us(CAST(date_trunc('month', r.day) + INTERVAL 2 MONTH AS TIMESTAMP)) AS lag
  FROM readings r JOIN stations s ON s.station_name = r.station_name WHERE r.day IS NOT NULL
)
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) AS DATE) AS arrival_day,
       data_type, count(*) AS late_readings, avg(lag) / 86400000000 AS mean_days_late, max(lag) / 86400000000 AS max_days_late
FROM lags WHERE lag >= 0 GROUP BY 1, 2"""

STREAM_MONTHLY_CUTOFF_SQL = with_views(CATALOGUE_VIEWS, READING_VIEWS) + """
, counted AS (
  SELECT * FROM readings
  WHERE day IS NOT NULL
    AND epoch_us(loaded_at) < epoch_us(CAST(date_trunc('month', day) + INTERVAL 2 MONTH AS TIMESTAMP))
), daily AS (
  SELECT s.id, r.day AS date, s.elevation,
         avg(CASE WHEN r.data_type = 'TMAX' THEN r.data END) / 10 AS tmax,
         avg(CASE WHEN r.data_type = 'TMIN' THEN r.data END) / 10 AS tmin,
         avg(CASE WHEN r.data_type = 'PRCP' THEN r.data END) AS prcp,
         CAST(year(r.day) AS INTEGER) AS year, CAST(month(r.day) AS INTEGER) AS month
  FROM counted r JOIN stations s ON r.station_name = s.station_name
  GROUP BY s.id, r.day, s.elevation
)
SELECT id, year, month, elevation, avg(tmax) AS tmax, avg(tmin) AS tmin, sum(prcp) AS prcp
FROM daily GROUP BY id, year, month, elevation"""
