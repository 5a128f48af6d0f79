"""The whole chain in one run: catalogue text, readings, grid and boundaries to the tables
the dashboard reads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from elevclim.operators.normals import month_normals, station_normals
from elevclim.operators.readings import monthly_rollup
from elevclim.operators.regression import fit_lines
from elevclim.operators.surfaces import summarize_bands, summarize_states
from elevclim.plans import common, ingest
from elevclim.plans.catalogue import publish_stations
from elevclim.plans.surfaces import wide_state_summary
from elevclim.session import workspace
from elevclim.sources import files, schemas, tables
from elevclim.plans.sql_common import (
    CATALOGUE_VIEWS, CELL_VIEWS, DAILY_VIEWS, MODEL_VIEWS, MONTHLY_VIEWS, SUMMARY_VIEWS, wide, with_views,
)


@dataclass(frozen=True)
class RefreshOutputs:
    """Folders written by one refresh, each replaced on a rerun."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run every step and replace each output below ``out``: stations, daily (per year),
    monthly (per year), cells, station normals, models and the state, band and month
    serving tables. Returns the state summary with one column per period.

    Each table is read back from storage before the next step uses it, so a lost executor
    only repeats the current step.
    """
    o = RefreshOutputs(out)

    def grid_branch() -> DataFrame:
        cells = common.save(common.cells(spark, root).select(*schemas.CELLS.fieldNames()), o.path("cells"))
        files.write_cells_text(cells, o.path("cells_text"))
        return cells

    # The grid does not depend on the readings: clip it as a concurrent Spark job while the
    # readings are ingested, so both branches share the cluster.
    with ThreadPoolExecutor(max_workers=1) as pool:
        cells_future = pool.submit(grid_branch)
        stations = publish_stations(spark, root, o.path("stations"))
        readings = tables.read_observations(spark, root)
        ingest.write_daily_years(readings, stations, o.path("daily"))
        daily = files.read_daily(spark, o.path("daily"))
        files.write_partitioned(monthly_rollup(daily), o.path("monthly"), "year", whole=True)
        monthly = files.read_monthly(spark, o.path("monthly"))
        cells = cells_future.result()

    normals = common.save(station_normals(monthly), o.path("station_normals"))
    models = common.save(fit_lines(normals, ["metric", "period"]), o.path("models"))
    common.report_fits(models, ["metric", "period"])

    summary = common.save(summarize_states(cells, models, tables.read_state_names(spark, root)), o.path("state_summary"))
    common.save(summarize_bands(cells, models), o.path("band_summary"))
    common.save(month_normals(monthly), o.path("month_normals"), partition_by="metric")
    wide = wide_state_summary(summary)
    return wide.select("state_name", "metric", *[c for c in wide.columns if c.startswith("from_")])


def climate_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain into a new folder below the shared checkpoint folder; returns the
    per-state table the dashboard shows, one row per state name and metric."""
    return refresh(spark, root, workspace(spark, "refresh"))


# Reference SQL (DuckDB) for the refresh result, over the input tables as views.

CLIMATE_REFRESH_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, MODEL_VIEWS, CELL_VIEWS, SUMMARY_VIEWS) + wide("state_summary", "state_name, metric")
