"""Binary tile files decoded into strips by the raster source."""

import math
import os
import tempfile

import numpy as np

from elevclim.sources.rasters import encode_tile, read_rasters


def test_tiles_decode_to_strips_exactly(spark):
    folder = tempfile.mkdtemp(prefix="tiles-")
    west = np.array([[1.5, -999.0, 3.25], [math.nan, 5.0, 4500.0]])
    east = np.array([[7.0, 8.0, 9.0]])
    with open(os.path.join(folder, "co_west.npz"), "wb") as fh:
        fh.write(encode_tile(west, row0=10, col0=0, x0=100.0, y0=2000.0, dx=250.0))
    with open(os.path.join(folder, "co_east.npz"), "wb") as fh:
        fh.write(encode_tile(east, row0=10, col0=3, x0=850.0, y0=2000.0, dx=250.0))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a tile")
    rows = {(r["source"], r["row_idx"]): r for r in read_rasters(spark, folder).collect()}
    assert set(rows) == {("co_west.npz", 10), ("co_west.npz", 11), ("co_east.npz", 10)}
    second = rows[("co_west.npz", 11)]
    assert (second["col0"], second["x0"], second["y"], second["dx"]) == (0, 100.0, 2250.0, 250.0)
    assert math.isnan(second["pixels"][0]) and second["pixels"][1:] == [5.0, 4500.0]
    assert rows[("co_west.npz", 10)]["pixels"] == [1.5, -999.0, 3.25]
    assert rows[("co_east.npz", 10)]["col0"] == 3
