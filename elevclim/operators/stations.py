"""Station catalogue: fixed-width lines to the table of kept contiguous-US stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elevclim.functions.text import decimal_or_null, fixed_field
from elevclim.operators.numbering import number_rows
from elevclim.settings import COUNTRY_PREFIX, EXCLUDED_STATES

PARSED = ["station_name", "latitude", "longitude", "elevation", "state", "name"]


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Slice each ``value`` line by 1-based position: code 1-11, latitude 13-20,
    longitude 22-30, elevation 32-37, state 39-40, name 42-71; every field trimmed."""
    v = F.col("value")
    return lines.select(
        v.alias("value"),
        fixed_field(v, 1, 11).alias("station_name"),
        decimal_or_null(fixed_field(v, 13, 8)).alias("latitude"),
        decimal_or_null(fixed_field(v, 22, 9)).alias("longitude"),
        decimal_or_null(fixed_field(v, 32, 6)).alias("elevation"),
        fixed_field(v, 39, 2).alias("state"),
        fixed_field(v, 42, 30).alias("name"),
    )


def first_failed_check(country: str = COUNTRY_PREFIX, excluded=EXCLUDED_STATES, above: float = 0.0):
    """The first line check that fails, in report order, or NULL when all pass."""
    c = F.col
    return (
        F.when(c("latitude").isNull() | c("longitude").isNull() | c("elevation").isNull(), "unparsable")
        .when(~c("station_name").startswith(country), "not_us")
        .when((F.length(c("state")) != 2) | c("state").isin(*excluded), "state")
        .when(~(c("elevation") > above), "elevation")
        .when(c("name") == "", "name")
    )


def screen_catalogue(lines: DataFrame, country: str = COUNTRY_PREFIX, excluded=EXCLUDED_STATES,
                     above: float = 0.0) -> DataFrame:
    """Every distinct line with its parsed fields and ``reason``: the first failed check,
    ``conflict`` when its code also has a passing line with other parsed values, else NULL."""
    parsed = parse_catalogue(lines.select("value").distinct())
    parsed = parsed.withColumn("reason", first_failed_check(country, excluded, above))
    passing = parsed.filter(F.col("reason").isNull()).select(*PARSED).distinct()
    variants = passing.groupBy("station_name").agg(F.count(F.lit(1)).alias("variants"))
    conflicted = variants.filter(F.col("variants") > 1).select("station_name", F.lit(True).alias("_conflict"))
    return (
        parsed.join(conflicted, "station_name", "left")
        .withColumn(
            "reason",
            F.when(F.col("reason").isNull() & F.col("_conflict"), F.lit("conflict")).otherwise(F.col("reason")),
        )
        .drop("_conflict")
    )


def kept_stations(lines: DataFrame, country: str = COUNTRY_PREFIX, excluded=EXCLUDED_STATES,
                  above: float = 0.0) -> DataFrame:
    """Stations that pass every check, one row per code, numbered 1..n in code order.

    Identical lines count once; a code whose passing lines differ in any parsed field is
    ambiguous and gives no station.
    """
    parsed = parse_catalogue(lines.select("value"))
    passing = parsed.filter(first_failed_check(country, excluded, above).isNull())
    fields = F.struct(*PARSED[1:])
    # One aggregate per code: the code is unambiguous when its smallest and largest parsed
    # tuples agree, which also collapses identical lines.
    per_code = passing.groupBy("station_name").agg(F.min(fields).alias("_lo"), F.max(fields).alias("_hi"))
    unique = per_code.filter(F.col("_lo") == F.col("_hi")).select("station_name", "_lo.*")
    numbered = number_rows(unique, order=["station_name"], buckets=[F.substring("station_name", 1, 7)])
    return numbered.select(F.col("id").cast("int").alias("id"), *PARSED)


def catalogue_rejections(lines: DataFrame) -> DataFrame:
    """One row per distinct line text that yields no station, with its reason and copy count."""
    copies = lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
    rejected = screen_catalogue(lines).filter(F.col("reason").isNotNull()).select("value", "reason")
    return rejected.join(copies, "value").select("value", "reason", "copies")
