"""Keep the stored tables current as readings and catalogues arrive, each equal to a full run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.operators.normals import month_normals, station_normals
from elevclim.operators.regression import fit_lines
from elevclim.operators.surfaces import summarize_bands, summarize_states
from elevclim.plans import common, refresh
from elevclim.plans.catalogue import publish_stations
from elevclim.plans.monthly import build_from_readings, cutoff_micros, follow_catalogue, merge_late_readings
from elevclim.plans.surfaces import wide_state_summary
from elevclim.session import workspace
from elevclim.sources import files, schemas, tables

# Load times (UTC) that split the archive into batches.
BATCH_STARTS = ("1980-01-01 00:00:00", "2000-01-01 00:00:00", "2010-01-01 00:00:00")


def _paths(out: str) -> list[str]:
    """Station-day sums, daily and monthly folder below ``out``."""
    return [f"{out.rstrip('/')}/{name}" for name in ("day_sums", "daily", "monthly")]


def catalogue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``station_name`` and ``change`` (added, dropped or changed) of stations whose entries differ.
    A new id alone is no change."""
    columns = [c for c in new.columns if c not in ("id", "station_name")]
    sides = [df.select("station_name", F.struct(*columns).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    both = sides[0].join(sides[1], "station_name", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("station_name", change.alias("change"))


def update_catalogue(spark: SparkSession, stations: DataFrame, out: str) -> DataFrame:
    """Bring the station, daily and monthly tables below ``out`` in line with a new catalogue.

    The readings are not read again: station-day sums are kept by code for every station that ever
    reported, so that an added station gets all its days. The station table is replaced last, so that an
    update that stops midway is done again. Returns the changes, as stored in ``<out>/catalogue_changes``.
    """
    stations = common.save_in_workspace(stations, "new-stations")
    old = spark.read.parquet(f"{out}/stations").select(*stations.columns)
    changes = common.save(catalogue_changes(old, stations), f"{out}/catalogue_changes")
    follow_catalogue(spark, stations, *_paths(out))
    common.save(stations, f"{out}/stations")
    return changes


def monthly_after_update(spark: SparkSession, first: DataFrame, then: DataFrame, readings: DataFrame) -> DataFrame:
    """Build the tables with the catalogue ``first``, update them to ``then``, and return the monthly table
    with each station's code."""
    out = workspace(spark, "catalogue-update")
    build_from_readings(spark, common.save(first, f"{out}/stations"), readings, *_paths(out))
    update_catalogue(spark, then, out)
    codes = spark.read.parquet(f"{out}/stations").select("id", "station_name")
    monthly = files.read_monthly(spark, f"{out}/monthly").join(codes, "id")
    return monthly.select("id", "station_name", "year", "month", "elevation", "tmax", "tmin", "prcp")


def _renew(spark: SparkSession, path: str, fresh: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Replace the rows of stations ``ids`` in the table at ``path``, or the whole table without ``ids``."""
    if ids is not None:
        kept = spark.read.parquet(path).select(*fresh.columns).join(ids, "id", "left_anti")
        fresh = common.save_in_workspace(kept.unionByName(fresh), "renewed")
    return common.save(fresh, path)


def renew_results(spark: SparkSession, out: str, state_names: DataFrame, readings: DataFrame | None = None) -> DataFrame:
    """Bring normals, models and serving tables below ``out`` in line with its monthly table.

    Given the ``readings`` that were added last, only normals of their stations are computed again. The
    lines are then fitted to all normals: these are few, and sums kept from earlier fits would drift.
    Returns the state table, one column per period.
    """
    monthly, ids = files.read_monthly(spark, f"{out}/monthly"), None
    if readings is not None:
        codes = spark.read.parquet(f"{out}/stations").select("station_name", "id")
        ids = common.save_in_workspace(codes.join(readings.select("station_name").distinct(), "station_name", "left_semi").select("id"), "touched")
        monthly = monthly.join(ids, "id", "left_semi")
    normals = _renew(spark, f"{out}/station_normals", station_normals(monthly), ids)
    _renew(spark, f"{out}/month_normals", month_normals(monthly), ids)
    models = common.save(fit_lines(normals, ["metric", "period"]), f"{out}/models")
    cells = spark.read.parquet(f"{out}/cells")
    common.save(summarize_bands(cells, models), f"{out}/band_summary")
    wide = wide_state_summary(common.save(summarize_states(cells, models, state_names), f"{out}/state_summary"))
    return wide.select("state_name", "metric", *[c for c in wide.columns if c.startswith("from_")])


def refresh_in_batches(spark: SparkSession, root: str, out: str, starts: Sequence[str] = BATCH_STARTS) -> DataFrame:
    """Take in the readings in batches by load time, and renew every table below ``out`` after each.

    Later batches cost what they touch: their station-days, the months and normals of their stations.
    A batch that stopped midway can be run again and counts once. Returns the state table after each
    batch, numbered from 1.
    """
    stations = publish_stations(spark, root, f"{out}/stations")
    common.save(common.cells(spark, root).select(*schemas.CELLS.fieldNames()), f"{out}/cells")
    readings, names = tables.read_observations(spark, root), tables.read_state_names(spark, root)
    cuts = [None, *[F.timestamp_micros(F.lit(cutoff_micros(start))) for start in sorted(starts)], None]
    results = []
    for number, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
        batch = readings if start is None else readings.where(F.col("loaded_at") >= start)
        batch = batch if end is None else batch.where(F.col("loaded_at") < end)
        if start is None:
            build_from_readings(spark, stations, batch, *_paths(out))
        else:
            merge_late_readings(spark, stations, batch, *_paths(out), merge_id=f"batch-{number}")
        state = renew_results(spark, out, names, None if start is None else batch)
        results.append(common.save(state.select(F.lit(number).alias("batch"), "*"), f"{out}/after_batch/{number}"))
    return reduce(DataFrame.unionByName, results)


def incremental_refresh(spark: SparkSession, root: str, starts: Sequence[str] = BATCH_STARTS) -> DataFrame:
    """The whole chain kept current over several batches of readings: the state table after each."""
    return refresh_in_batches(spark, root, workspace(spark, "upkeep"), starts)


# Reference SQL (DuckDB): a full refresh over the readings that each batch ends with.

INCREMENTAL_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT {number} AS batch, * FROM ("
    + refresh.CLIMATE_REFRESH_SQL.replace("FROM observations", f"FROM (SELECT * FROM observations WHERE loaded_at < '{end}+00')")
    + ")"
    for number, end in enumerate([*BATCH_STARTS, "9999-12-31 00:00:00"], 1)
)
