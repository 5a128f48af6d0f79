"""Column expressions on small hand-made rows."""

from pyspark.sql import functions as F

from elevclim.functions import band_label, days_in_month, decimal_or_null, elevation_band, parse_day, period_of
from elevclim.functions.calendar import in_periods


def test_parse_day_accepts_only_real_eight_digit_days(spark):
    texts = ["19380101", "20000229", "19000229", "19270230", "19541301", "19600600", "1988-06-01",
             "2018123", "201812311", " 20181231", "2018121 ", "2018121T", "201812 1", "1988-6-1", "+2018121", None]
    rows = spark.createDataFrame([(t,) for t in texts], "d string").select(
        "d", parse_day(F.col("d")).cast("string").alias("day")
    ).collect()
    got = {r["d"]: r["day"] for r in rows}
    assert got["19380101"] == "1938-01-01"
    assert got["20000229"] == "2000-02-29"
    for bad in ["19000229", "19270230", "19541301", "19600600", "1988-06-01", "2018123", "201812311", " 20181231",
                "2018121 ", "2018121T", "201812 1", "1988-6-1", "+2018121"]:
        assert got[bad] is None, bad
    assert got[None] is None


def test_period_labels_and_edges(spark):
    years = [1918, 1919, 1938, 1939, 2018, 2019]
    rows = spark.createDataFrame([(y,) for y in years], "y int").select(
        "y", period_of(F.col("y")).alias("p"), in_periods(F.col("y")).alias("inside")
    ).collect()
    got = {r["y"]: (r["p"], r["inside"]) for r in rows}
    assert got == {
        1918: (None, False), 1919: ("1919_1938", True), 1938: ("1919_1938", True),
        1939: ("1939_1958", True), 2018: ("1999_2018", True), 2019: (None, False),
    }


def test_bands_are_closed_on_the_right(spark):
    values = [1.0, 200.0, 200.5, 201.0, 4400.0, 4401.0]
    rows = spark.createDataFrame([(v,) for v in values], "e double").select(
        "e", elevation_band(F.col("e")).alias("b")
    ).withColumn("label", band_label(F.col("b"))).collect()
    got = {r["e"]: (r["b"], r["label"]) for r in rows}
    assert got == {
        1.0: (1, "0-200"), 200.0: (1, "0-200"), 200.5: (2, "201-400"), 201.0: (2, "201-400"),
        4400.0: (22, "4201-4400"), 4401.0: (23, "4401-4600"),
    }


def test_decimal_and_month_length(spark):
    row = spark.createDataFrame([("37.1886", "-999.9", "12.", ".5", "1e5", "NaN", "")], "a string, b string, c string, d string, e string, f string, g string").select(
        *[decimal_or_null(F.col(c)).alias(c) for c in "abcdefg"],
        days_in_month(F.lit(2000), F.lit(2)).alias("feb2000"),
        days_in_month(F.lit(1900), F.lit(2)).alias("feb1900"),
        days_in_month(F.lit(2021), F.lit(4)).alias("apr"),
    ).first()
    assert (row["a"], row["b"], row["c"], row["d"]) == (37.1886, -999.9, 12.0, 0.5)
    assert row["e"] is None and row["f"] is None and row["g"] is None
    assert (row["feb2000"], row["feb1900"], row["apr"]) == (29, 28, 30)
