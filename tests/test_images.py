"""Elevation images to cells, and the monthly table as text."""

import struct
import tempfile

import numpy as np
import pytest

from elevclim.plans import common, images, monthly
from elevclim.plans.monthly import BUILD_MONTHLY_SQL
from elevclim.sources import files, tables
from elevclim.sources.tiff import first_band
from tests.compare import assert_same_rows


def _image(pixels: np.ndarray, rows_per_strip: int = 2, apart: bool = False, place: tuple | None = None) -> bytes:
    """An uncompressed TIFF image of ``pixels[row, column, band]`` in their byte order.

    With ``apart``, each band has strips of its own. ``place`` is x and y of the upper left corner and the
    pixel size.
    """
    height, width, bands = pixels.shape
    order = ">" if pixels.dtype.byteorder == ">" else "<"
    planes = [pixels[:, :, i] for i in range(bands)] if apart else [pixels]
    strips = [plane[i : i + rows_per_strip].tobytes() for plane in planes for i in range(0, height, rows_per_strip)]
    places = np.cumsum([8, *map(len, strips)])
    after = int(places[-1])
    lists = struct.pack(f"{order}{len(strips)}I", *places[:-1]) + struct.pack(f"{order}{len(strips)}I", *map(len, strips))
    at_place = after + len(lists)
    # One number of up to 4 bytes stands in the tag itself.
    offsets, sizes = (places[0], len(strips[0])) if len(strips) == 1 else (after, after + 4 * len(strips))
    kind = {"f": 3, "i": 2}.get(pixels.dtype.kind)
    tags = [
        (256, 3, 1, width), (257, 3, 1, height), (258, 3, 1, 8 * pixels.itemsize), (259, 3, 1, 1), (273, 4, len(strips), offsets),
        (277, 3, 1, bands), (278, 3, 1, rows_per_strip), (279, 4, len(strips), sizes), (284, 3, 1, 1 + apart),
    ]
    tags += [(339, 3, 1, kind)] if kind else []
    if place:
        x, y, size = place
        lists += struct.pack(f"{order}9d", size, size, 0, 0, 0, 0, x, y, 0)
        tags += [(33550, 12, 3, at_place), (33922, 12, 6, at_place + 24)]
    # A single 2-byte number stands in the first two bytes of its field.
    entries = [struct.pack(f"{order}HHI", *tag[:3]) + struct.pack(f"{order}HH" if tag[1:3] == (3, 1) else f"{order}I", *([tag[3], 0] if tag[1:3] == (3, 1) else [tag[3]])) for tag in tags]
    directory = struct.pack(f"{order}H", len(tags)) + b"".join(entries) + bytes(4)
    head = b"MM\0*" if order == ">" else b"II*\0"
    return head + struct.pack(f"{order}I", after + len(lists)) + b"".join(strips) + lists + directory


@pytest.mark.parametrize("kind", ["<f4", "<i2", "<u2", ">f4", ">i2", ">u2"])
@pytest.mark.parametrize("apart", [False, True])
def test_first_band_round_trip(kind, apart):
    pixels = (np.arange(5 * 5 * 2).reshape(5, 5, 2) * 3 + (40_000 if "u" in kind else 0)).astype(kind)
    assert (first_band(_image(pixels, apart=apart)) == pixels[:, :, 0]).all()
    for broken in (b"", b"II*\0", _image(pixels)[:100]):
        with pytest.raises(ValueError):
            first_band(broken)


def test_one_national_image_gives_the_cells_of_every_state(spark, sf01):
    """The grid's strips, written as placed images of one row, clip to the same cells as the grid itself."""
    strips = tables.read_raster_strips(spark, sf01).collect()
    table = [
        (f"x/us_{i}.tif", _image(np.array(s.pixels, "<f4").reshape(1, -1, 1), place=(s.x0 - s.dx / 2, s.y + s.dx / 2, s.dx)))
        for i, s in enumerate(strips)
    ]
    square = np.full((3, 4, 1), 7, "<i2")
    table += [("x/unplaced.tif", _image(square)), ("x/broken.tif", _image(square)[:50]), ("x/far.tif", _image(square, place=(9e8, 9e8, 1.0))), ("x/a.xml", b"")]
    out = tempfile.mkdtemp(prefix="placed-")
    images_table = spark.createDataFrame(table, "path string, content binary")
    cells = images.clip_images(images_table, tables.read_zone_vertices(spark, sf01), out)
    expected = common.cells(spark, sf01).select("state", "x", "y", "elevation")
    assert sorted(map(tuple, cells.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect())) != []
    left_out = {tuple(r) for r in spark.read.parquet(f"{out}/left_out").collect()}
    assert {path for path, _ in left_out} == {"x/unplaced.tif", "x/broken.tif"} and ("x/unplaced.tif", images.UNPLACED) in left_out


def test_equal_cells_take_successive_ids(spark):
    """Half of the lines are equal, more than are written out at once."""
    rows = [("ca", 10.25)] * 25_000 + [("ca", i / 8) for i in range(1, 12_000)] + [("CA", 3.0), ("az", 4499.5)] * 500
    text, out = (tempfile.mkdtemp(prefix="cells-") for _ in "ab")
    files.write_cells_text(spark.createDataFrame(rows, "state string, elevation double").repartition(5), text)
    for _ in range(2):
        loaded = sorted(map(tuple, images.load_cells(spark, text, out).collect()))
        assert loaded == [(i, *row) for i, row in enumerate(sorted(rows), 1)]


def test_usable_pixels_become_cells(spark):
    pixels = np.array([[[10.5, 1], [np.nan, 1]], [[-999, 1], [4500, 1]], [[0, 1], [7, 1]], [[8, 1], [9, 1]]], "<f4")
    table = spark.createDataFrame(
        [("x/ca_1.tif", _image(pixels)), ("x/ca_2.tif", _image(pixels)[:90]), ("x/ca_1.tif.aux.xml", b"<a/>")], "path string, content binary"
    )
    out = tempfile.mkdtemp(prefix="cells-")
    cells = sorted(tuple(r) for r in images.cells_from_images(table, out).collect())
    assert [c[1:] for c in cells] == [("ca", 0, 0, 10.5), ("ca", 2, 1, 7.0), ("ca", 3, 0, 8.0), ("ca", 3, 1, 9.0)]
    assert [r.path for r in spark.read.parquet(f"{out}/unreadable").collect()] == ["x/ca_2.tif"]


def test_monthly_text_comes_back_unchanged(spark, sf001):
    assert_same_rows(monthly.monthly_csv_roundtrip(spark, sf001), sf001, BUILD_MONTHLY_SQL)
