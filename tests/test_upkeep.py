"""Stored tables equal a full rebuild, whatever arrives in between and wherever a job stops."""

import tempfile

import pytest
from pyspark.sql import functions as F

from elevclim.operators.readings import daily_from_readings, monthly_rollup
from elevclim.plans import common, ingest, monthly, upkeep
from elevclim.sources import files, tables
from tests.compare import _close, _norm, _sort_key


def _same(one, other):
    one, other = (sorted((tuple(map(_norm, r)) for r in df.select(*other.columns).collect()), key=_sort_key) for df in (one, other))
    assert len(one) == len(other) and all(_close(a, b) for x, y in zip(one, other) for a, b in zip(x, y))


def _renumbered(stations, dropped):
    kept = stations.where(~F.col("station_name").isin(dropped)).orderBy("station_name").collect()
    rows = [(i, *row[1:]) for i, row in enumerate(kept, 1)]
    return stations.sparkSession.createDataFrame(rows, stations.schema)


def test_readings_merged_before_and_after_their_station_joins(spark, sf001):
    """The readings of a station that the catalogue lacks are kept until it is listed."""
    full = common.save_in_workspace(common.stations(spark, sf001), "stations")
    readings = tables.read_observations(spark, sf001)
    codes = [r[0] for r in readings.join(full, "station_name").groupBy("station_name").count().orderBy("station_name").limit(1).collect()]
    of_new = F.col("station_name").isin(codes)
    early, late, last = readings.where(~of_new), readings.where(of_new & (F.col("date") < "1990")), readings.where(of_new & (F.col("date") >= "1990"))
    out = tempfile.mkdtemp(prefix="upkeep-")
    paths = [f"{out}/{name}" for name in ("day_sums", "daily", "monthly")]
    few = common.save(_renumbered(full, codes), f"{out}/stations")
    monthly.build_from_readings(spark, few, early, *paths)
    before = monthly.merge_late_readings(spark, few, late, *paths, merge_id="1")
    _same(before, monthly_rollup(daily_from_readings(early, few)))
    monthly.merge_late_readings(spark, full, last, *paths, merge_id="2")
    _same(files.read_daily(spark, paths[1]), daily_from_readings(readings, full))
    _same(files.read_monthly(spark, paths[2]), monthly_rollup(daily_from_readings(readings, full)))


def test_catalogue_changes_are_reported_once(spark, sf001):
    full = common.save_in_workspace(common.stations(spark, sf001), "stations")
    names = [r.station_name for r in full.orderBy("station_name").collect()]
    old = _renumbered(full, names[:1]).withColumn("elevation", F.when(F.col("station_name") == names[1], 1.5).otherwise(F.col("elevation")))
    out = tempfile.mkdtemp(prefix="upkeep-")
    readings = tables.read_observations(spark, sf001)
    monthly.build_from_readings(spark, common.save(old, f"{out}/stations"), readings, f"{out}/day_sums", f"{out}/daily", f"{out}/monthly")
    new = _renumbered(full, names[-1:])
    changes = {tuple(r) for r in upkeep.update_catalogue(spark, new, out).collect()}
    assert changes == {(names[0], "added"), (names[1], "changed"), (names[-1], "dropped")}
    _same(files.read_monthly(spark, f"{out}/monthly"), monthly_rollup(daily_from_readings(readings, new)))
    assert upkeep.update_catalogue(spark, new, out).count() == 0


def test_a_stopped_ingestion_can_be_resumed(spark, sf001, monkeypatch):
    """A second run stops while it writes files: the old table is gone, but no year counts as complete."""
    stations, readings = common.stations(spark, sf001), tables.read_observations(spark, sf001)
    out = f"{tempfile.mkdtemp(prefix='daily-')}/daily"
    ingest.write_daily_years(readings, stations, out)
    complete = common.save_in_workspace(files.read_daily(spark, out), "complete")

    years = sorted(r.year for r in complete.select("year").distinct().collect())
    middle = years[len(years) // 2]

    def stop_midway(batches):
        for batch in batches:
            if middle in batch["year"].to_pylist():
                raise RuntimeError("stopped")
            yield batch

    def write_until_stopped(df, path, column, fmt="parquet", whole=False):
        df.mapInArrow(stop_midway, df.schema).write.mode("overwrite").partitionBy(column).parquet(path)

    monkeypatch.setattr(files, "write_partitioned", write_until_stopped)
    with pytest.raises(Exception, match="stopped"):
        ingest.write_daily_years(readings, stations, out)
    monkeypatch.undo()
    assert files.read_daily(spark, out).count() < complete.count()
    _same(ingest.resume_daily(spark, sf001, out), complete)
