"""Approximate answers stay within their stated error of the exact ones."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from elevclim.functions.calendar import period_of
from elevclim.plans import common, grid, ingest, readings_reports
from elevclim.functions.calendar import parse_day
from elevclim.sources import tables


def _rank_ok(values, got, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return got in values and lo - tol * n <= target <= hi + tol * n


def test_daily_percentiles_within_rank_error(spark, sf001):
    got = ingest.approx_daily_percentiles(spark, sf001).collect()
    daily = common.daily(spark, sf001).filter(F.col("tmax").isNotNull())
    daily = daily.withColumn("period", period_of(F.col("year"))).filter(F.col("period").isNotNull())
    exact = defaultdict(list)
    for r in daily.select("id", "period", "tmax").collect():
        exact[(r["id"], r["period"])].append(r["tmax"])
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["id"], r["period"])]
        assert r["days"] == len(values)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(values, r[col], q), (r, col)


def test_cell_quantiles_within_rank_error(spark, sf001):
    got = grid.approx_cell_elevation_quantiles(spark, sf001).collect()
    exact = defaultdict(list)
    for r in common.cells(spark, sf001).select("state", "elevation").collect():
        exact[r["state"]].append(r["elevation"])
    assert {r["state"] for r in got} == set(exact)
    for r in got:
        assert r["cells"] == len(exact[r["state"]])
        assert _rank_ok(exact[r["state"]], r["median"], 0.5)
        assert _rank_ok(exact[r["state"]], r["p95"], 0.95)


def test_distinct_station_estimate_within_ten_percent(spark, sf001):
    got = {r["year"]: r for r in readings_reports.approx_distinct_stations_by_year(spark, sf001).collect()}
    obs = tables.read_observations(spark, sf001).withColumn("day", parse_day(F.col("date")))
    exact = obs.filter(F.col("day").isNotNull()).groupBy(F.year("day").alias("year")).agg(
        F.countDistinct("station_name").alias("n"), F.count(F.lit(1)).alias("readings")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r["year"]]["stations_estimate"] - r["n"]) <= 0.1 * r["n"]
        assert got[r["year"]]["readings"] == r["readings"]
