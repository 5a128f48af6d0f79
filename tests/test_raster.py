"""Clipping by the even-odd rule, cropping, pixel classes and ring checks on small grids."""

import math

from elevclim.operators.raster import clip_to_zones, crop_to_boxes, land_cells, raster_quality, ring_checks
from elevclim.sources import schemas


def _grid(spark, width, height, value=lambda r, c: 100.0, source="t.tif"):
    """Unit pixels with centres at (c + 0.5, r + 0.5), one strip per row."""
    rows = [(source, r, 0, 0.5, r + 0.5, 1.0, [float(value(r, c)) for c in range(width)]) for r in range(height)]
    return spark.createDataFrame(rows, schemas.RASTER_STRIPS)


def _zones(spark, rings):
    rows = []
    for state, ring, pts in rings:
        closed = pts + [pts[0]]
        rows += [(state, ring, i, float(x), float(y)) for i, (x, y) in enumerate(closed)]
    return spark.createDataFrame(rows, "state string, ring int, seq int, x double, y double")


def test_square_with_hole_keeps_eight_cells(spark):
    zones = _zones(spark, [
        ("sq", 0, [(0, 0), (3, 0), (3, 3), (0, 3)]),
        ("sq", 1, [(1, 1), (2, 1), (2, 2), (1, 2)]),
    ])
    cells = clip_to_zones(_grid(spark, 4, 4), zones).collect()
    got = sorted((r["row_idx"], r["col_idx"]) for r in cells)
    assert got == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (2, 2)]
    assert {r["state"] for r in cells} == {"SQ"}


def test_island_in_lake_and_shared_border(spark):
    zones = _zones(spark, [
        ("aa", 0, [(0, 0), (5, 0), (5, 5), (0, 5)]),
        ("aa", 1, [(1, 1), (4, 1), (4, 4), (1, 4)]),
        ("aa", 2, [(2, 2), (3, 2), (3, 3), (2, 3)]),
        ("bb", 0, [(5, 0), (8, 0), (8, 5), (5, 5)]),
    ])
    cells = clip_to_zones(_grid(spark, 8, 5), zones).collect()
    keys = [(r["row_idx"], r["col_idx"]) for r in cells]
    assert len(keys) == len(set(keys)) == 8 * 5 - 8
    by_state = {}
    for r in cells:
        by_state.setdefault(r["state"], set()).add((r["row_idx"], r["col_idx"]))
    assert (2, 2) in by_state["AA"] and (1, 1) not in by_state["AA"]
    assert len(by_state["BB"]) == 15


def test_slanted_border_splits_pixels_once(spark):
    zones = _zones(spark, [
        ("left", 0, [(0, 0), (6.3, 0), (2.7, 6), (0, 6)]),
        ("right", 0, [(6.3, 0), (10, 0), (10, 6), (2.7, 6)]),
    ])
    cells = clip_to_zones(_grid(spark, 10, 6), zones).collect()
    keys = [(r["row_idx"], r["col_idx"]) for r in cells]
    assert len(keys) == len(set(keys)) == 60


def test_land_cells_drop_unusable_values(spark):
    values = [-999.0, 0.0, 0.5, 4499.0, 4500.0, math.nan, 12.0, -3.0]
    grid = _grid(spark, 8, 1, value=lambda r, c: values[c])
    zones = _zones(spark, [("z", 0, [(0, 0), (8, 0), (8, 1), (0, 1)])])
    got = sorted(r["elevation"] for r in land_cells(grid, zones).collect())
    assert got == [0.5, 12.0, 4499.0]


def test_crop_masks_outside_pixels_in_the_box(spark):
    zones = _zones(spark, [("tri", 0, [(0, 0), (4, 0), (0, 4)])])
    rows = crop_to_boxes(_grid(spark, 6, 6), zones).collect()
    assert len(rows) == 16
    inside = {(r["row_idx"], r["col_idx"]) for r in rows if r["elevation"] == 100.0}
    assert inside == {(r, c) for r in range(4) for c in range(4) if c + r + 1 < 4}
    assert all(r["elevation"] == -999.0 for r in rows if (r["row_idx"], r["col_idx"]) not in inside)


def test_pixel_classes_add_up(spark):
    values = [-999.0, 0.0, -5.0, 0.5, 4499.0, 4500.0, 5000.0, math.nan]
    r = raster_quality(_grid(spark, 8, 2, value=lambda _r, c: values[c])).first()
    assert (r["strips"], r["pixels"]) == (2, 16)
    assert (r["nodata_pixels"], r["nan_pixels"], r["low_pixels"], r["high_pixels"], r["valid_pixels"]) == (2, 2, 4, 4, 4)
    assert (r["min_valid"], r["max_valid"]) == (0.5, 4499.0)


def test_ring_checks_area_and_closure(spark):
    rows = [("co", 0, i, float(x), float(y)) for i, (x, y) in enumerate([(0, 0), (4, 0), (4, 3), (0, 3), (0, 0)])]
    rows += [("co", 1, i, float(x), float(y)) for i, (x, y) in enumerate([(1, 1), (2, 1), (2, 2)])]
    got = {r["ring"]: r for r in ring_checks(spark.createDataFrame(rows, "state string, ring int, seq int, x double, y double")).collect()}
    assert (got[0]["vertices"], got[0]["closed"], got[0]["area"]) == (5, True, 12.0)
    assert (got[1]["vertices"], got[1]["closed"], got[1]["area"]) == (3, False, 0.5)
    assert (got[0]["min_x"], got[0]["max_x"], got[0]["min_y"], got[0]["max_y"]) == (0.0, 4.0, 0.0, 3.0)
