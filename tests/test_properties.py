"""Properties: clipping agrees with a per-pixel brute force and never gives a pixel to two
zones; results do not depend on row order or partitioning; a state's mean prediction equals
the mean of its cells' predictions."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from elevclim.operators.raster import clip_to_zones
from elevclim.operators.readings import daily_from_readings
from elevclim.operators.surfaces import predict_cells, summarize_states
from elevclim.plans import common
from elevclim.sources import schemas, tables
from tests.compare import _norm


def _inside(px, py, ring):
    crossings = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            crossings += 1
    return crossings % 2 == 1


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    cut_top=st.floats(min_value=0.3, max_value=9.7),
    cut_bottom=st.floats(min_value=0.3, max_value=9.7),
    notch_share=st.floats(min_value=0.1, max_value=0.9),
)
def test_split_zones_partition_the_pixels(spark, cut_top, cut_bottom, notch_share):
    # Two zones share a slanted border; the left one has a notch on its west side that stays
    # inside it, so the zones never overlap.
    notch = notch_share * min(cut_top, cut_bottom)
    left = [(0.0, 0.0), (cut_bottom, 0.0), (cut_top, 6.0), (0.0, 6.0), (0.0, 4.0), (notch, 3.0), (0.0, 2.0), (0.0, 0.0)]
    right = [(cut_bottom, 0.0), (10.0, 0.0), (10.0, 6.0), (cut_top, 6.0), (cut_bottom, 0.0)]
    rows = [("l", 0, i, x, y) for i, (x, y) in enumerate(left)] + [("r", 0, i, x, y) for i, (x, y) in enumerate(right)]
    zones = spark.createDataFrame(rows, "state string, ring int, seq int, x double, y double")
    strips = spark.createDataFrame(
        [("t", r, 0, 0.5, r + 0.5, 1.0, [1.0] * 10) for r in range(6)], schemas.RASTER_STRIPS
    )
    got = [(r["state"], r["row_idx"], r["col_idx"]) for r in clip_to_zones(strips, zones).collect()]
    keys = [(r, c) for _, r, c in got]
    assert len(keys) == len(set(keys))
    expected = set()
    for r in range(6):
        for c in range(10):
            for name, ring in (("L", left), ("R", right)):
                if _inside(c + 0.5, r + 0.5, ring):
                    expected.add((name, r, c))
    on_border = {(r, c) for r in range(6) for c in range(10)
                 if sum(_inside(c + 0.5, r + 0.5, ring) for ring in (left, right)) != 1}
    assert {g for g in got if (g[1], g[2]) not in on_border} == {e for e in expected if (e[1], e[2]) not in on_border}


def test_results_ignore_row_order_and_partitioning(spark, sf001):
    obs = tables.read_observations(spark, sf001)
    shuffled = obs.repartition(7, F.rand(5)).sortWithinPartitions(F.rand(9))
    stations = common.stations(spark, sf001)

    cols = ["id", "date", "tmax", "tmin", "prcp"]
    a = sorted(tuple(_norm(r[c]) for c in cols) for r in daily_from_readings(obs, stations).collect())
    b = sorted(tuple(_norm(r[c]) for c in cols) for r in daily_from_readings(shuffled, stations).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all((u == v) or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1, abs(u))) for u, v in zip(x, y))


def test_state_mean_equals_mean_of_cell_predictions(spark, sf001):
    cells = common.cells(spark, sf001)
    models = common.models(spark, sf001)
    names = common.state_names(spark, sf001)
    fast = {(r["metric"], r["state_name"], r["period"]): r["value"] for r in summarize_states(cells, models, names).collect()}
    named = names.select(F.upper("state").alias("state"), "state_name")
    slow = (
        predict_cells(cells, models).join(named, "state")
        .groupBy("metric", "state_name", "period").agg(F.avg("value").alias("value")).collect()
    )
    assert len(slow) == len(fast)
    for r in slow:
        assert fast[(r["metric"], r["state_name"], r["period"])] == pytest.approx(r["value"], rel=1e-9, abs=1e-9)
