"""Stored tables read back exactly: daily CSV per year, cell text, yearly replacement, restarts."""

import tempfile

from pyspark.sql import functions as F

from elevclim.plans import common, grid, ingest
from elevclim.sources import files, tables
from tests.compare import _norm


def _rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=str)


def test_daily_csv_round_trip_is_exact(spark, sf001):
    daily = common.daily(spark, sf001)
    back = ingest.daily_csv_roundtrip(spark, sf001)
    assert _rows(back, daily.columns) == _rows(daily, daily.columns)


def test_cell_text_round_trip_is_exact(spark, sf001):
    cells = common.cells(spark, sf001)
    back = grid.load_cells_csv(spark, sf001)
    assert _rows(back, ["state", "elevation"]) == _rows(cells, ["state", "elevation"])


def test_replacing_one_year_leaves_the_others(spark, sf001):
    out = tempfile.mkdtemp(prefix="daily-")
    ingest.write_daily_years(tables.read_observations(spark, sf001), common.stations(spark, sf001), out)
    before = files.read_daily(spark, out)
    years = [r["year"] for r in before.select("year").distinct().orderBy("year").collect()]
    target = years[len(years) // 2]
    others_before = _rows(before.filter(F.col("year") != target), before.columns)
    year_rows = ingest.ingest_year(spark, sf001, year=target, out=out)
    after = files.read_daily(spark, out)
    assert _rows(after.filter(F.col("year") != target), after.columns) == others_before
    expected = common.daily(spark, sf001).filter(F.col("year") == target)
    assert _rows(year_rows, expected.columns) == _rows(expected, expected.columns)


def test_resume_finishes_an_interrupted_ingest(spark, sf001):
    out = tempfile.mkdtemp(prefix="daily-resume-")
    daily = common.daily(spark, sf001)
    years = sorted(r["year"] for r in daily.select("year").distinct().collect())
    done, partial = years[:5], years[5]
    files.write_daily(daily.filter(F.col("year").isin(done)), out)
    ingest.mark_years_done(spark, out, done)
    files.write_daily(daily.filter((F.col("year") == partial) & (F.col("month") <= 3)), out)
    result = ingest.resume_daily(spark, sf001, out)
    assert _rows(result, daily.columns) == _rows(daily, daily.columns)
    again = ingest.resume_daily(spark, sf001, out)
    assert _rows(again, daily.columns) == _rows(daily, daily.columns)


def test_headerless_reading_files_read_with_a_fixed_schema(spark, sf001):
    from elevclim.sources import tables as t

    obs = t.read_observations(spark, sf001).drop("loaded_at")
    out = tempfile.mkdtemp(prefix="readings-csv-")
    obs.write.mode("overwrite").option("header", False).csv(out)
    back = files.read_observations_csv(spark, out)
    assert back.columns == obs.columns
    assert _rows(back, obs.columns) == _rows(obs, obs.columns)
