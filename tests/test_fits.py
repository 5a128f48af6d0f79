"""Least-squares lines and their variants against NumPy brute force."""

import numpy as np
import pytest

from elevclim.operators.regression import fit_lines, fit_planes, leave_one_out_errors, trimmed_fits


def _points(spark, groups):
    rows = [(g, i, float(x), float(y)) for g, pts in groups.items() for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "g string, id int, elevation double, value double")


def test_lines_match_hand_worked_fits(spark):
    pts = _points(spark, {
        "a": [(100, 20), (1100, 14), (2100, 11)],
        "flat_x": [(5, 1), (5, 2)],
        "flat_y": [(5, 1), (6, 1)],
        "single": [(7, 3)],
    })
    got = {r["g"]: (r["slope"], r["intercept"], r["r2"], r["n"]) for r in fit_lines(pts, ["g"]).collect()}
    assert got["a"][0] == pytest.approx(-0.0045)
    assert got["a"][1] == pytest.approx(19.95)
    assert got["a"][2] == pytest.approx(27 / 28)
    assert got["flat_x"] == (0.0, 1.5, None, 2)
    assert got["flat_y"] == (0.0, 1.0, 1.0, 2)
    assert got["single"] == (0.0, 3.0, None, 1)


def test_leave_one_out_matches_refits(spark):
    rng = np.random.default_rng(7)
    groups = {
        "many": [(float(x), float(0.5 - 0.006 * x + rng.normal())) for x in rng.uniform(0, 3000, 25)],
        "lever": [(10.0, 1.0), (10.0, 2.0), (10.0, 4.0), (500.0, 7.0)],
        "pair": [(1.0, 2.0), (3.0, 5.0)],
        "lone": [(4.0, 9.0)],
    }
    got = {(r["g"], r["id"]): r["loo_error"] for r in leave_one_out_errors(_points(spark, groups), ["g"]).collect()}
    for g, pts in groups.items():
        for i, (x, y) in enumerate(pts):
            rest = [p for j, p in enumerate(pts) if j != i]
            if not rest:
                assert got[(g, i)] is None
                continue
            xs, ys = np.array([p[0] for p in rest]), np.array([p[1] for p in rest])
            if xs.min() == xs.max():
                expected = y - ys.mean()
            else:
                slope, intercept = np.polyfit(xs, ys, 1)
                expected = y - (slope * x + intercept)
            assert got[(g, i)] == pytest.approx(expected, rel=1e-7, abs=1e-9), (g, i)


def test_planes_match_numpy_least_squares(spark):
    rng = np.random.default_rng(3)
    n = 40
    e, lat, lon = rng.uniform(0, 3000, n), rng.uniform(25, 49, n), rng.uniform(-124, -67, n)
    y = 30 - 0.0065 * e - 0.4 * lat + 0.01 * lon + rng.normal(0, 0.3, n)
    rows = [("g", i, float(e[i]), float(lat[i]), float(lon[i]), float(y[i])) for i in range(n)]
    # A group whose predictors are linearly dependent with the constant, and one too small.
    rows += [("dep", i, float(i), 2.0 * i + 1, 5.0, float(i)) for i in range(6)]
    rows += [("few", i, float(i), float(i * i), float(i ** 3), 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id int, elevation double, latitude double, longitude double, value double")
    got = {r["g"]: r for r in fit_planes(df, ["g"], ["elevation", "latitude", "longitude"]).collect()}
    design = np.column_stack([np.ones(n), e, lat, lon])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    r = got["g"]
    assert [r["intercept"], r["b_elevation"], r["b_latitude"], r["b_longitude"]] == pytest.approx(list(coef), rel=1e-6)
    resid = y - design @ coef
    assert r["r2"] == pytest.approx(1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean())), rel=1e-9)
    assert r["n"] == n
    for g in ("dep", "few"):
        assert got[g]["intercept"] is None and got[g]["r2"] is None


def _trim_reference(pts, k=3.0):
    kept = list(pts)
    rounds, dropped = 0, 0
    while True:
        rounds += 1
        xs, ys = np.array([p[0] for p in kept]), np.array([p[1] for p in kept])
        if xs.min() == xs.max():
            slope, intercept = 0.0, ys.mean()
        else:
            slope, intercept = np.polyfit(xs, ys, 1)
        res = ys - (slope * xs + intercept)
        s = np.sqrt(np.mean(res ** 2))
        drop = (np.abs(res) > k * s) if s > 0 else np.zeros(len(kept), bool)
        if not drop.any():
            return slope, intercept, len(kept), dropped, rounds
        dropped += int(drop.sum())
        kept = [p for p, d in zip(kept, drop) if not d]


def test_trimmed_fits_match_iterative_reference(spark):
    rng = np.random.default_rng(11)
    base = [(float(x), float(20 - 0.0065 * x + rng.normal(0, 0.2))) for x in rng.uniform(0, 3000, 60)]
    outliers = base + [(1500.0, 40.0), (200.0, -15.0)]
    groups = {"clean": base, "dirty": outliers, "flat": [(1.0, 2.0), (1.0, 2.0), (1.0, 2.0)]}
    got = {r["g"]: r for r in trimmed_fits(_points(spark, groups), ["g"]).collect()}
    for g, pts in groups.items():
        slope, intercept, n, dropped, rounds = _trim_reference(pts)
        r = got[g]
        assert r["slope"] == pytest.approx(slope, abs=1e-9)
        assert r["intercept"] == pytest.approx(intercept, rel=1e-9)
        assert (r["n"], r["dropped"], r["rounds"]) == (n, dropped, rounds), g
