"""Streaming jobs: several arriving files, a stop and restart, and a replayed batch."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from elevclim.functions.calendar import parse_day
from elevclim.operators.day_sums import readings_to_sums
from elevclim.operators.readings import daily_from_readings, monthly_rollup
from elevclim.plans import common
from elevclim.sources import tables
from elevclim.streaming.jobs import closed_months, count_arrivals, monthly_with_cutoff, upsert_daily
from elevclim.streaming.state import StationDaySums, day_sums
from tests.compare import _norm


def _split_readings(root: str, parts: int, write_first: int | None = None, order: str = "loaded_at"):
    """Copy the readings into a table of ``parts`` files, by default ordered by load time.
    Only the first ``write_first`` files are written now; the returned function writes the rest."""
    table = pq.read_table(os.path.join(root, "observations.parquet")).sort_by(order)
    folder = tempfile.mkdtemp(prefix="arrivals-")
    os.mkdir(os.path.join(folder, "observations.parquet"))
    step = -(-table.num_rows // parts)

    def write(indices):
        for i in indices:
            pq.write_table(table.slice(i * step, step), os.path.join(folder, "observations.parquet", f"part-{i:03d}.parquet"))

    first = parts if write_first is None else write_first
    write(range(first))
    return folder, lambda: write(range(first, parts))


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u))
            else:
                assert u == v


def test_daily_upsert_survives_a_restart(spark, sf001):
    folder, write_rest = _split_readings(sf001, 4, write_first=2)
    stations = common.stations(spark, sf001)
    out = tempfile.mkdtemp(prefix="daily-stream-")
    upsert_daily(spark, folder, stations, out, files_per_batch=1)
    write_rest()
    result = upsert_daily(spark, folder, stations, out, files_per_batch=1)
    expected = daily_from_readings(tables.read_observations(spark, sf001), stations)
    cols = expected.columns
    _same(_rows(result, cols), _rows(expected, cols))


def test_replayed_batch_is_not_counted_twice(spark, sf001):
    stations = common.stations(spark, sf001)
    obs = tables.read_observations(spark, sf001).withColumn("day", parse_day(F.col("date")))
    batch = day_sums(obs.filter(F.col("day").isNotNull()))
    sums = StationDaySums(spark, tempfile.mkdtemp(prefix="sums-"))
    sums.merge(batch, 0)
    once = _rows(sums.daily(stations), ["id", "date", "tmax", "tmin", "prcp"])
    sums.merge(batch, 0)
    assert _rows(sums.daily(stations), ["id", "date", "tmax", "tmin", "prcp"]) == once


def test_a_batch_rewrites_only_the_months_it_touches(spark, sf001):
    stations = common.stations(spark, sf001)
    batch = readings_to_sums(tables.read_observations(spark, sf001)).filter("year >= 2009").persist()
    late = batch.filter("year = 2010 and month = 3")
    assert late.count() > 0
    results = []
    for folders in (["year"], ["year", "month"]):
        root = tempfile.mkdtemp(prefix="sums-")
        sums = StationDaySums(spark, root, folders)
        sums.merge(batch, 0)
        before = _part_files(f"{root}/sums")
        sums.merge(late, 1)
        rewritten = {os.path.dirname(p) for p in before - _part_files(f"{root}/sums")}
        assert rewritten == {"year=2010/month=3" if "month" in folders else "year=2010"}
        results.append(_rows(sums.daily(stations), ["id", "date", "tmax", "tmin", "prcp"]))
        assert sums.read().agg(F.sum("n_tmax")).first()[0] == batch.unionByName(late).agg(F.sum("n_tmax")).first()[0]
    _same(*results)


def _part_files(folder: str) -> set[str]:
    return {os.path.relpath(os.path.join(d, p), folder) for d, _, names in os.walk(folder) for p in names if p.startswith("part-")}


def test_arrivals_and_monthly_cutoff_over_several_batches(spark, sf001):
    folder, _ = _split_readings(sf001, 3)
    arrivals = count_arrivals(spark, folder, tempfile.mkdtemp(prefix="arrivals-out-"), files_per_batch=1)
    obs = tables.read_observations(spark, sf001)
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    expected = obs.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("station_name").alias("stations")
    )
    cols = ["arrival_day", "readings", "stations"]
    assert _rows(arrivals.select(*cols), cols) == _rows(expected, cols)

    stations = common.stations(spark, sf001)
    out = tempfile.mkdtemp(prefix="monthly-out-")
    monthly = monthly_with_cutoff(spark, folder, stations, out, files_per_batch=1)
    parsed = obs.withColumn("d", parse_day(F.col("date")))
    close = F.unix_date(F.add_months(F.trunc("d", "month"), 2)).cast("long") * 86_400_000_000
    counted = parsed.filter(F.col("d").isNotNull() & (F.unix_micros("loaded_at") < close)).drop("d")
    expected_m = monthly_rollup(daily_from_readings(counted, stations))
    mcols = expected_m.columns
    _same(_rows(monthly, mcols), _rows(expected_m, mcols))
    assert spark.read.parquet(os.path.join(out, "too_late")).count() > 0


def test_every_closed_month_is_emitted_with_its_final_values(spark, sf001):
    # Files in order of the observation day: readings of a month arrive after others have closed it.
    folder, _ = _split_readings(sf001, 3, order="date")
    stations = common.stations(spark, sf001)
    out = tempfile.mkdtemp(prefix="monthly-out-")
    monthly = monthly_with_cutoff(spark, folder, stations, out, files_per_batch=1)
    last = tables.read_observations(spark, sf001).agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    close = F.unix_date(F.add_months(F.make_date("year", "month", F.lit(1)), 2)).cast("long") * 86_400_000_000
    expected = monthly.filter(close <= last)
    _same(_rows(closed_months(spark, out), monthly.columns), _rows(expected, monthly.columns))


def test_one_file_and_a_folder_of_files_stream_alike(spark, sf001):
    folder, _ = _split_readings(sf001, 3)
    one, several = (count_arrivals(spark, f, tempfile.mkdtemp(prefix="arrivals-out-")) for f in (sf001, folder))
    assert _rows(one, one.columns) == _rows(several, several.columns) != []


def test_sums_stay_right_when_the_catalogue_grows(spark, sf001):
    folder, write_rest = _split_readings(sf001, 2, write_first=1)
    grown = common.stations(spark, sf001)
    # Ids of the smaller catalogue differ.
    small = grown.filter("id > 1").withColumn("id", F.col("id") - 1)
    out = tempfile.mkdtemp(prefix="daily-stream-")
    upsert_daily(spark, folder, small, out)
    write_rest()
    result = upsert_daily(spark, folder, grown, out)
    expected = daily_from_readings(tables.read_observations(spark, sf001), grown)
    _same(_rows(result, expected.columns), _rows(expected, expected.columns))
