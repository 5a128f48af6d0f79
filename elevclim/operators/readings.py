"""Raw readings to daily and monthly tables, and the checks applied to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elevclim.functions.calendar import parse_day
from elevclim.settings import ELEMENT_OF_METRIC, METRIC_DIVISOR, METRICS, MISSING_VALUE

READING_COLUMNS = [
    "station_name", "date", "data_type", "data", "m_flag", "q_flag", "s_flag", "obs_time", "loaded_at",
]


def with_day(readings: DataFrame) -> DataFrame:
    """Adds ``day``: the reading's date when ``date`` is a real ``yyyyMMdd`` day, else NULL."""
    return readings.withColumn("day", parse_day(F.col("date")))


def station_keys(stations: DataFrame) -> DataFrame:
    """The columns of the station table a reading needs.

    The join carries no hint: the station table is small, so Spark's size-checked planner
    broadcasts it and the readings are never shuffled for the join; should it outgrow the
    broadcast threshold, the join falls back to a shuffle join.
    """
    return stations.select("station_name", "id", "elevation")


def attach_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join on the exact station code: adds ``id`` and ``elevation`` and drops readings of
    stations outside the table. Joining before any aggregate shrinks the shuffle."""
    return readings.join(station_keys(stations), "station_name")


def element_means(readings: DataFrame, keys: list[str], metrics=METRICS, divisors=None) -> DataFrame:
    """Long readings to one row per ``keys`` with one column per metric.

    Each metric is the mean of the non-null ``data`` of its element divided by its divisor
    (default: temperatures by 10 to degrees C, precipitation left in tenths of a mm; pass
    ``{"prcp": 10.0}`` for mm). NULL when the group has no such reading. A group with only other
    elements still gives a row. One aggregate in place of ``pivot``, so Spark makes one shuffle
    with map-side partial sums.
    """
    scale = {**METRIC_DIVISOR, **(divisors or {})}
    aggs = [
        (F.avg(F.when(F.col("data_type") == ELEMENT_OF_METRIC[m], F.col("data"))) / scale[m]).alias(m)
        for m in metrics
    ]
    return readings.groupBy(*keys).agg(*aggs)


def daily_from_readings(readings: DataFrame, stations: DataFrame, divisors=None) -> DataFrame:
    """One row per kept station and real day with any reading: tmax and tmin in degrees C,
    prcp in raw tenths of a mm unless ``divisors`` says otherwise. Copies, flagged readings and
    sentinels all count."""
    dated = with_day(readings.select("station_name", "date", "data_type", "data"))
    joined = attach_stations(dated.filter(F.col("day").isNotNull()), stations)
    daily = element_means(joined, ["id", "day", "elevation"], divisors=divisors)
    return daily.select(
        "id",
        F.col("day").alias("date"),
        "elevation",
        *METRICS,
        F.year("day").alias("year"),
        F.month("day").alias("month"),
    )


def pivot_all_stations(readings: DataFrame) -> DataFrame:
    """Every station worldwide, one row per station code and date text, before any filter."""
    wide = element_means(readings.select("station_name", "date", "data_type", "data"), ["station_name", "date"])
    return wide.withColumn("country", F.substring("station_name", 1, 2))


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """One row per station and calendar month: mean tmax, mean tmin, summed prcp.

    NULL days are skipped and a month with none gives NULL, not 0. No completeness rule.
    """
    return daily.groupBy("id", "year", "month", "elevation").agg(
        F.avg("tmax").alias("tmax"), F.avg("tmin").alias("tmin"), F.sum("prcp").alias("prcp")
    ).select("id", "year", "month", "elevation", "tmax", "tmin", "prcp")


def reading_reason(known: str = "_known") -> F.Column:
    """First failing check of a reading row: bad date, unknown station, missing value, flag."""
    return (
        F.when(F.col("day").isNull(), F.lit("bad_date"))
        .when(F.col(known).isNull(), F.lit("unknown_station"))
        .when(F.col("data").isNull() | (F.col("data") == MISSING_VALUE), F.lit("missing_value"))
        .when(F.col("q_flag").isNotNull(), F.lit("flagged"))
    )


def screen_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every reading with ``reason`` (first failed row check, else NULL) and the station's id
    and elevation when known. Exact copies are not yet marked."""
    keys = station_keys(stations).withColumnRenamed("station_name", "_code")
    dated = with_day(readings.select(*READING_COLUMNS))
    joined = dated.join(keys, dated["station_name"] == keys["_code"], "left").withColumn(
        "_known", F.col("_code")
    )
    return joined.withColumn("reason", reading_reason()).drop("_code", "_known")


def repeat_rows(rows: DataFrame, times: F.Column, at_once: int = 10_000) -> DataFrame:
    """Each row ``times`` times, none for 0. It is repeated in blocks, so that no array grows with
    the count."""
    counted = rows.withColumn("_times", times).filter(F.col("_times") > 0)
    blocks = counted.withColumn(
        "_before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_times") - 1, F.lit(at_once).cast("long")))
    )
    block = F.least(F.col("_times") - F.col("_before"), F.lit(at_once)).cast("int")
    return blocks.withColumn("_row", F.explode(F.array_repeat(F.lit(True), block))).select(*rows.columns)


def quarantine(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings that fail validation, each with the first reason. Of k equal rows that pass
    the row checks, k - 1 are reported as ``copy``.

    Equal rows share their reason, so that one count over one scan serves both cases. Hardly any rows
    are equal, so that counting before the shuffle would hold a whole file split in memory: rows are
    dealt out first, and each task counts its share."""
    screened = screen_readings(readings, stations).repartition(*[c for c in READING_COLUMNS if c != "data"])
    equal = screened.groupBy(*READING_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("_k"))
    reported = F.when(F.col("reason").isNull(), F.col("_k") - 1).otherwise(F.col("_k"))
    return repeat_rows(equal, reported).select(*READING_COLUMNS, F.coalesce("reason", F.lit("copy")).alias("reason"))


def clean_daily(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily table from validated readings only, where the latest version of each
    station-day-element supersedes earlier ones (ties at the latest ``loaded_at`` averaged).

    Three aggregates: distinct rows, sums per load time, then the sums at the latest load time per
    station and day. The readings of a station and day meet in one task, so that one shuffle serves
    all three and no task holds more than its share of the stations' days.
    """
    screened = screen_readings(readings, stations).filter(F.col("reason").isNull()).repartition("id", "day")
    distinct_rows = screened.select(*READING_COLUMNS, "day", "id", "elevation").distinct()
    per_load = distinct_rows.groupBy("id", "elevation", "day", "data_type", "loaded_at").agg(
        F.sum("data").alias("_sum"), F.count("data").alias("_n")
    )
    aggs = []
    for m in METRICS:
        is_elem = F.col("data_type") == ELEMENT_OF_METRIC[m]
        latest = F.max_by(
            F.when(is_elem, F.struct("_sum", "_n")), F.when(is_elem, F.col("loaded_at"))
        )
        aggs.append(latest.alias(f"_{m}"))
    daily = per_load.groupBy("id", "day", "elevation").agg(*aggs)
    return daily.select(
        "id",
        F.col("day").alias("date"),
        "elevation",
        *[(F.col(f"_{m}._sum") / F.col(f"_{m}._n") / METRIC_DIVISOR[m]).alias(m) for m in METRICS],
        F.year("day").alias("year"),
        F.month("day").alias("month"),
    )
