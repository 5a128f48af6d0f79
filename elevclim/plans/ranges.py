"""How much of the modelled change could be chance in the station network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.operators.numbering import number_rows
from elevclim.operators.regression import fit_lines
from elevclim.operators.reshape import first_to_last
from elevclim.operators.surfaces import summarize_states
from elevclim.plans import common
from elevclim.settings import period_labels
from elevclim.sources import schemas

# With this many redraws, the share of changes below a limit is right to half a percentage point.
REDRAWS = 2000
LOW, HIGH = 0.05, 0.95
SEED = 1


def redrawn_stations(ids: DataFrame, redraws: int, seed: int) -> DataFrame:
    """``redraw`` and ``id``: for each redraw as many stations as ``ids`` holds, drawn with replacement.

    Each draw is a hash of its number, so that the same seed gives the same rows on any cluster.
    """
    numbered = common.save_in_workspace(number_rows(ids, ["id"], [F.floor(F.col("id") / 10_000)], id_col="_place"), "numbered")
    count = numbered.count()
    draws = ids.sparkSession.range(redraws * count).select(
        F.floor(F.col("id") / max(1, count)).alias("redraw"), (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, count))) + 1).alias("_place")
    )
    return draws.join(numbered, "_place").select("redraw", "id")


def change_ranges(normals: DataFrame, cells: DataFrame, state_names: DataFrame, redraws: int = REDRAWS, seed: int = SEED) -> DataFrame:
    """Per metric and state: the modelled ``change`` from the first to the last period, and ``low`` and
    ``high``, between which it lies in nine of ten redraws of the stations.

    A drawn station brings all its normals. The lines are fitted anew for each redraw, in one aggregate over
    all of them. A redraw without a station in either period does not count for that metric.
    """
    first, last = period_labels()[0], period_labels()[-1]
    summary = common.save_in_workspace(summarize_states(cells, fit_lines(normals, ["metric", "period"]), state_names), "summary")
    changes = first_to_last(summary, ["metric", "state_name"]).select("metric", "state_name", "change")

    points = normals.where(F.col("period").isin(first, last))
    drawn = redrawn_stations(normals.select("id").distinct(), redraws, seed).join(points, "id")
    lines = fit_lines(drawn, ["redraw", "metric", "period"])
    sign = F.when(F.col("period") == last, 1).otherwise(-1)
    shifts = lines.groupBy("redraw", "metric").agg(
        F.count(F.lit(1)).alias("periods"), F.sum(sign * F.col("slope")).alias("slope"), F.sum(sign * F.col("intercept")).alias("intercept")
    )
    # One row for each metric, with one entry for each redraw.
    by_metric = shifts.where("periods = 2").groupBy("metric").agg(F.collect_list(F.struct("slope", "intercept")).alias("shifts"))

    code = F.upper("state").alias("_code")
    means = cells.groupBy(code).agg(F.avg("elevation").alias("_elevation")).join(state_names.select(code, "state_name"), "_code")
    of_states = changes.join(means.select("state_name", "_elevation"), "state_name").join(by_metric, "metric", "left")
    redrawn = F.array_sort(F.transform("shifts", lambda s: F.col("_elevation") * s["slope"] + s["intercept"]))
    ranked = of_states.withColumn("_changes", F.when(F.col("change").isNotNull(), redrawn))
    limits = [F.get("_changes", F.ceil(F.size("_changes") * share).cast("int") - 1).alias(name) for share, name in ((LOW, "low"), (HIGH, "high"))]
    return ranked.select("metric", "state_name", "change", *limits)


def state_change_ranges(spark: SparkSession, root: str, redraws: int = REDRAWS, seed: int = SEED) -> DataFrame:
    """The change of every state with the range that other stations could have given, to tell climate
    change from chance."""
    normals = common.save_in_workspace(common.station_normals(spark, root), "normals")
    cells = common.save_in_workspace(common.cells(spark, root).select(*schemas.CELLS.fieldNames()), "cells")
    return change_ranges(normals, cells, common.state_names(spark, root), redraws, seed)
