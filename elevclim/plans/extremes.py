"""Yearly extremes of the daily record: frost, heat, heavy rain and dry spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elevclim.plans import common, ingest

SUMMER_ABOVE = 25.0
# Tenths of a mm: a day is wet from 1 mm on.
WET_FROM = 10.0


def longest_dry_spells(daily: DataFrame) -> DataFrame:
    """Per station and year, the most successive calendar days that all have little or no rain."""
    in_order = Window.partitionBy("id", "year").orderBy("date")
    # Within a run of successive days, day number and row number rise together.
    run = F.unix_date("date") - F.row_number().over(in_order)
    dry = daily.filter(F.col("prcp") < WET_FROM).select("id", "year", run.alias("run"))
    return dry.groupBy("id", "year", "run").count().groupBy("id", "year").agg(F.max("count").alias("spell"))


def yearly_climate_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Extremes of each station and year from validated readings; null without values of the metric."""
    daily = common.save_in_workspace(ingest.daily_clean(spark, root), "clean-daily")
    measured = daily.groupBy("id", "year").agg(
        *(F.count(m).alias(f"{m}_days") for m in ("tmax", "tmin", "prcp")),
        F.count_if(F.col("tmin") < 0).alias("frost"),
        F.count_if(F.col("tmax") > SUMMER_ABOVE).alias("summer"),
        F.count_if(F.col("prcp") >= WET_FROM).alias("wet"),
        F.max("tmax").alias("hottest"),
        F.min("tmin").alias("coldest"),
        F.max("prcp").alias("wettest"),
    )

    def known(metric: str, value: F.Column) -> F.Column:
        return F.when(F.col(f"{metric}_days") > 0, value)

    return measured.join(longest_dry_spells(daily), ["id", "year"], "left").select(
        "id", "year", "tmax_days", "tmin_days", "prcp_days",
        known("tmin", F.col("frost")).alias("frost_days"),
        known("tmax", F.col("summer")).alias("summer_days"),
        known("prcp", F.col("wet")).alias("wet_days"),
        "hottest", "coldest", "wettest",
        known("prcp", F.coalesce("spell", F.lit(0))).cast("bigint").alias("longest_dry_spell"),
    )


# Reference SQL (DuckDB) over the input tables as views.

YEARLY_CLIMATE_EXTREMES_SQL = ingest.DAILY_CLEAN_SQL.replace("SELECT s.id, l.day", ", clean AS (SELECT s.id, l.day") + """)
, runs AS (
  SELECT id, year, count(*) AS n FROM (
    SELECT id, year, date - CAST(row_number() OVER (PARTITION BY id, year ORDER BY date) AS INTEGER) AS run
    FROM clean WHERE prcp < 10) GROUP BY id, year, run
), spells AS (SELECT id, year, max(n) AS n FROM runs GROUP BY id, year)
SELECT c.id, c.year, count(tmax) AS tmax_days, count(tmin) AS tmin_days, count(prcp) AS prcp_days,
       CASE WHEN count(tmin) > 0 THEN count(*) FILTER (WHERE tmin < 0) END AS frost_days,
       CASE WHEN count(tmax) > 0 THEN count(*) FILTER (WHERE tmax > 25) END AS summer_days,
       CASE WHEN count(prcp) > 0 THEN count(*) FILTER (WHERE prcp >= 10) END AS wet_days,
       max(tmax) AS hottest, min(tmin) AS coldest, max(prcp) AS wettest,
       CASE WHEN count(prcp) > 0 THEN coalesce(max(s.n), 0) END AS longest_dry_spell
FROM clean c LEFT JOIN spells s ON s.id = c.id AND s.year = c.year GROUP BY c.id, c.year"""
