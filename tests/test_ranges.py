"""Ranges of the modelled change against redraws made one by one."""

import numpy as np
import pytest

from elevclim.plans import ranges
from elevclim.settings import period_labels


def _line(x, y):
    return (0.0, y.mean()) if x.min() == x.max() else np.polyfit(x, y, 1)


@pytest.mark.parametrize("stations", [4, 30])
def test_ranges_hold_nine_of_ten_redraws(spark, stations):
    draw = np.random.default_rng(stations)
    first, last = period_labels()[0], period_labels()[-1]
    heights = draw.integers(1, 3000, stations).astype(float)
    values = {p: draw.normal(20, 2, stations) - heights / 150 for p in (first, last)}
    # One station has no normal in the first period.
    rows = [("tmax", p, i * 7, heights[i].item(), v[i].item()) for p, v in values.items() for i in range(stations) if i or p == last]
    rows += [("tmin", last, 0, heights[0].item(), 5.0)]
    normals = spark.createDataFrame(rows, "metric string, period string, id int, elevation double, value double")
    cells = spark.createDataFrame([("ca", 100.0), ("ca", 300.0), ("co", 2500.0), ("xx", 1.0)], "state string, elevation double")
    names = spark.createDataFrame([("CA", "California"), ("CO", "Colorado")], "state string, state_name string")
    found = {(r.metric, r.state_name): r for r in ranges.change_ranges(normals, cells, names).collect()}
    assert found == {(r.metric, r.state_name): r for r in ranges.change_ranges(normals, cells, names).collect()}
    changes = []
    for _ in range(20_000):
        of_last = draw.integers(0, stations, stations)
        of_first = of_last[of_last > 0]
        if len(of_first):
            lines = [_line(heights[i], values[p][i]) for p, i in ((first, of_first), (last, of_last))]
            changes.append([np.polyval(lines[1], e) - np.polyval(lines[0], e) for e in (200.0, 2500.0)])
    for state, redrawn in zip(("California", "Colorado"), np.array(changes).T):
        row = found["tmax", state]
        for limit, low, high in ((row.low, 0.03, 0.07), (row.high, 0.93, 0.97)):
            assert np.mean(redrawn < limit - 1e-9) <= high and np.mean(redrawn <= limit + 1e-9) >= low
        assert row.low <= row.high
    assert [found["tmin", "Colorado"][name] for name in ("change", "low", "high")] == [None, None, None]
