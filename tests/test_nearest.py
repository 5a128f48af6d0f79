"""The search for near stations against all distances."""

import numpy as np
import pytest

from elevclim.operators import nearest as near


@pytest.mark.parametrize("stations, count", [(1, 5), (4, 5), (900, 5), (900, 1)])
def test_nearest_equals_all_distances(monkeypatch, stations, count):
    monkeypatch.setattr(near, "SEARCHED", 50)
    monkeypatch.setattr(near, "TRIED", 3)
    draw = np.random.default_rng(stations)
    lat, lon = draw.integers(-90, 90, stations) / 2.0, draw.integers(-360, 360, stations) / 2.0
    lat[: stations // 3], lon[: stations // 3] = 40.5, lon[0]
    places, km = near.nearest(lat, lon, count)
    r = np.radians
    apart = near._half_chord(r(lat), r(lon), r(lat), r(lon))
    np.fill_diagonal(apart, np.inf)
    expected = np.argsort(apart, axis=1, kind="stable")[:, : min(count, stations - 1)]
    assert (places == expected).all() and km.shape == expected.shape
    if stations > 1:
        assert np.allclose(km, 2 * near.EARTH_KM * np.arcsin(np.sqrt(np.take_along_axis(apart, expected, 1))))


def test_a_wrong_reading_stands_out(spark):
    """One of 400 stations reports 15 degrees too much on one day."""
    draw = np.random.default_rng(2)
    lat, lon = draw.uniform(25, 49, 400), draw.uniform(-124, -67, 400)
    rows = [
        ("tmax", f"2000-01-0{day}", i, lat[i].item(), lon[i].item(), float(np.sin(lat[i]) + draw.normal(0, 0.5) + 15 * (i == 7 and day == 2)))
        for day in (1, 2, 3) for i in range(400)
    ]
    table = spark.createDataFrame(rows, "metric string, day string, id int, latitude double, longitude double, departure double")
    found = near.compare_with_nearest(table.selectExpr("metric", "cast(day as date) as date", "id", "latitude", "longitude", "departure"), 5)
    assert [(r.id, str(r.date)) for r in found.where("abs(difference) > 10").collect()] == [(7, "2000-01-02")]
    assert found.count() == 1200
