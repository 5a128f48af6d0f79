"""Physical plans: the station join is broadcast, scans read only the columns they need, and
the core chain runs without Python."""

from elevclim.plans import common


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_joins_stations_by_broadcast_and_prunes_columns(spark, sf001):
    plan = _plan(common.daily(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<station_name:string,date:string,data_type:string,data:double>" in plan


def test_core_chain_stays_in_the_jvm(spark, sf001):
    for df in (common.models(spark, sf001), common.cells(spark, sf001)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_no_cross_joins_and_partial_aggregation_first(spark, sf001):
    from elevclim.plans import surfaces, trends
    from elevclim.plans import readings_reports
    frames = [
        surfaces.state_summary_frame(spark, sf001),
        surfaces.band_summary_frame(spark, sf001),
        trends.band_station_normals(spark, sf001),
        readings_reports.duplicate_readings(spark, sf001),
    ]
    for df in frames:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    daily_plan = _plan(common.daily(spark, sf001))
    assert "partial_avg" in daily_plan


def test_surfaces_are_written_without_a_sort(spark, tmp_path):
    """Sorting the rows of a large grid by metric before they are written would spill them to disk."""
    from elevclim.plans.surfaces import save_by_metric

    cells = spark.createDataFrame([(1, 10.0), (2, 20.0)], "cell int, elevation double")
    runs = spark._jsparkSession.sharedState().statusStore()
    before = runs.executionsCount()
    table = save_by_metric(lambda metric: cells.selectExpr("cell", f"'{metric}' as metric", "elevation * 2 as value"), str(tmp_path / "surface"))
    plans = runs.executionsList()
    written = [plans.apply(i).physicalPlanDescription() for i in range(before, plans.size())]
    assert sum("InsertIntoHadoopFsRelationCommand" in plan for plan in written) == 3
    assert not any("Sort" in plan for plan in written)
    assert sorted(map(tuple, table.collect())) == sorted((c, m, 20.0 * c) for c in (1, 2) for m in ("tmax", "tmin", "prcp"))


def test_neighbours_are_compared_on_stored_days(spark, sf001):
    """Joining readings on month and period would parse each reading's date text many times."""
    from elevclim.plans.station_records import neighbour_check

    assert "date" in neighbour_check(spark, sf001).columns
    assert "observations.parquet" not in _plan(neighbour_check(spark, sf001))
