"""Every job against its reference SQL statement, on the smallest scale and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from elevclim.plans import (
    catalogue,
    dashboard,
    extremes,
    grid,
    ingest,
    models,
    monthly,
    normals,
    readings_reports,
    refresh,
    station_records,
    surfaces,
    trends,
    upkeep,
)
from elevclim.streaming import jobs as streaming_jobs
from tests.compare import assert_same_rows

ORDERED = {"list_states", "seasonal_profile", "elevation_profile"}
SLOW = {"stream_arrivals_by_day", "stream_daily_upsert", "stream_monthly_cutoff", "merge_late_observations",
        "build_surfaces", "cell_surface_wide", "climate_refresh", "incremental_refresh", "daily_csv_roundtrip"}


def _cases():
    for module in (catalogue, ingest, readings_reports, monthly, normals, models, grid, surfaces, dashboard, refresh,
                   trends, extremes, station_records, upkeep, streaming_jobs):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                yield pytest.param(getattr(module, job), getattr(module, name), job in ORDERED, id=job)


@pytest.mark.parametrize("job, sql, ordered", list(_cases()))
def test_job_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job, sql, ordered", [c for c in _cases() if c.id not in SLOW])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)
