"""Reruns replace what they should, and only that."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from elevclim.operators.quality import ConstraintViolation
from elevclim.plans import catalogue, common, ingest, refresh
from elevclim.sources import files, tables
from tests.compare import _norm


def _folder_without(spark, root: str, year: int) -> str:
    """The tables of ``root``, the readings without those of ``year``."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(root):
        os.symlink(os.path.join(root, name), os.path.join(folder, name)) if name != "observations.parquet" else None
    kept = tables.read_observations(spark, root).filter(~F.col("date").startswith(str(year)))
    kept.write.parquet(os.path.join(folder, "observations.parquet"))
    return folder


def test_years_that_left_the_readings_leave_the_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="refresh-")
    refresh.refresh(spark, sf001, out)
    assert files.read_daily(spark, f"{out}/daily").filter("year = 2018").count() > 0
    less = _folder_without(spark, sf001, 2018)
    assert ingest.ingest_year(spark, less, 2018, f"{out}/daily").count() == 0
    refresh.refresh(spark, less, out)
    assert files.read_daily(spark, f"{out}/daily").filter("year = 2018").count() == 0
    assert files.read_monthly(spark, f"{out}/monthly").filter("year = 2018").count() == 0


def _times(out: str) -> dict[str, float]:
    return {p: os.path.getmtime(os.path.join(d, p)) for d, _, names in os.walk(out) for p in names if p.startswith("part-")}


def test_resume_leaves_finished_years_alone(spark, sf001, monkeypatch):
    stations, readings = common.stations(spark, sf001), tables.read_observations(spark, sf001)
    out = f"{tempfile.mkdtemp(prefix='daily-')}/daily"
    ingest.write_daily_years(readings, stations, out)
    written = _times(out)
    ingest.resume_daily(spark, sf001, out)
    assert _times(out) == written

    stopped = f"{tempfile.mkdtemp(prefix='daily-')}/daily"
    write, calls = files.write_daily, []

    def write_once(*args, **options):
        if calls:
            raise RuntimeError("stopped")
        calls.append(1)
        write(*args, **options)

    monkeypatch.setattr(files, "write_daily", write_once)
    with pytest.raises(RuntimeError):
        ingest.resume_daily(spark, sf001, stopped, years_at_once=50)
    monkeypatch.undo()
    first = _times(stopped)
    result = ingest.resume_daily(spark, sf001, stopped, years_at_once=50)
    assert first and first.items() <= _times(stopped).items()
    assert result.count() == files.read_daily(spark, out).count()


@pytest.mark.parametrize("fault", ["copy", "null", "long"])
def test_a_broken_station_table_replaces_nothing(spark, sf001, monkeypatch, fault):
    out = tempfile.mkdtemp(prefix="stations-") + "/stations"
    good = catalogue.publish_stations(spark, sf001, out)
    rows = sorted(tuple(map(_norm, r)) for r in good.collect())
    stations = common.save_in_workspace(good, "stations")
    broken = {
        "copy": stations.unionByName(stations.limit(1)),
        "null": stations.withColumn("state", F.lit(None).cast("string")),
        "long": stations.withColumn("name", F.repeat(F.lit("x"), F.lit(101))),
    }[fault]
    monkeypatch.setattr(common, "stations", lambda *_: broken)
    with pytest.raises(ConstraintViolation):
        catalogue.publish_stations(spark, sf001, out)
    assert sorted(tuple(map(_norm, r)) for r in spark.read.parquet(out).collect()) == rows
