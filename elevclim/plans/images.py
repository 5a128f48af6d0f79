"""From elevation images to cells: images of one state each, or placed images that cover any states."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.operators.numbering import number_counted
from elevclim.operators.quality import assert_constraints
from elevclim.operators.raster import land_cells, usable_elevation
from elevclim.plans import common
from elevclim.session import workspace
from elevclim.sources import files, jdbc, tables
from elevclim.sources.tiff import open_image

IMAGE_SUFFIX = ".tif"
UNPLACED = "no map position"

_ROWS = "path string, row_idx int, pixels array<double>, x0 double, y double, dx double, fault string"
_ARROW_ROWS = pa.schema(
    [("path", pa.string()), ("row_idx", pa.int32()), ("pixels", pa.list_(pa.float64())), ("x0", pa.float64())]
    + [("y", pa.float64()), ("dx", pa.float64()), ("fault", pa.string())]
)

# Elevations of a state are numbered in groups of this many metres.
NUMBERED_METRES = 10


def image_rows(images: DataFrame) -> DataFrame:
    """Decode ``images`` (``path``, ``content``) to one row per pixel row, one strip at a time.

    Returns ``path``, ``row_idx``, ``pixels``, and the map position: ``x0`` and ``y`` of the first pixel's
    centre and the pixel width ``dx``, null in an image without one. An image that cannot be read in full
    gives one row with its ``fault`` instead.
    """

    def decoded(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        try:
            image = open_image(content)
        except ValueError as fault:
            yield pa.RecordBatch.from_pylist([{"path": path, "fault": str(fault)}], _ARROW_ROWS)
            return
        first = 0
        for strip in image.strips():
            rows = np.arange(first, first + len(strip), dtype=np.int32)
            pixels = pa.ListArray.from_arrays(np.arange(len(strip) + 1, dtype=np.int32) * image.width, strip.astype(float).ravel())
            nothing = pa.nulls(len(strip), pa.float64())
            x0, y, dx = nothing, nothing, nothing
            if image.place:
                left, top, width, height = image.place
                x0, y, dx = np.full(len(strip), left), top - rows * height, np.full(len(strip), width)
            columns = [pa.repeat(path, len(strip)), rows, pixels, x0, y, dx, pa.nulls(len(strip), pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=_ARROW_ROWS)
            first += len(strip)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from decoded(path.as_py(), content.as_py())

    return images.where(F.col("path").endswith(IMAGE_SUFFIX)).select("path", "content").mapInArrow(run, _ROWS)


def cells_from_images(images: DataFrame, out: str) -> DataFrame:
    """Usable pixels of all ``.tif`` images with the state from the file name.

    Writes ``<out>/cells`` (``state,elevation`` text) and ``<out>/unreadable`` (path and fault).
    """
    decoded = common.save_in_workspace(image_rows(images), "image-rows")
    decoded.filter("fault is not null").select("path", "fault").write.mode("overwrite").parquet(f"{out}/unreadable")
    state = F.substring(F.substring_index("path", "/", -1), 1, 2)
    cells = (
        decoded.filter("fault is null")
        .select("path", state.alias("state"), "row_idx", F.posexplode("pixels").alias("col_idx", "elevation"))
        .filter(usable_elevation(F.col("elevation")))
    )
    files.write_cells_text(cells, f"{out}/cells")
    return cells


def raster_files_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the elevation images in the raster files table."""
    return cells_from_images(tables.read_raster_files(spark, root), workspace(spark, "image-cells"))


def clip_images(images: DataFrame, vertices: DataFrame, out: str) -> DataFrame:
    """Clip all ``.tif`` images that carry a map position to the state boundaries, in one job.

    Returns the usable pixels inside a state, whatever the file name: ``path``, ``state``, ``row_idx``,
    ``col_idx``, ``x``, ``y`` and ``elevation``. An image may cover many states, and the pixels of images
    that overlap all count. Rows of pixels are spread over tasks, also those of one large image.

    Writes ``<out>/cells`` (``state,elevation`` text) and ``<out>/left_out`` (path and fault of images that
    are unreadable or have no position).
    """
    decoded = common.save_in_workspace(image_rows(images), "image-rows")
    fault = F.coalesce("fault", F.when(F.col("x0").isNull(), F.lit(UNPLACED)))
    decoded.select("path", fault.alias("fault")).where("fault is not null").distinct().write.mode("overwrite").parquet(f"{out}/left_out")
    # Rows of different images are different grid rows, even at the same place.
    row = F.struct("path", "row_idx").alias("row_idx")
    strips = decoded.where("x0 is not null").select(row, F.lit(0).alias("col0"), "x0", "y", "dx", "pixels")
    cells = common.save(
        land_cells(strips, vertices).select("row_idx.path", "state", "row_idx.row_idx", "col_idx", "x", "y", "elevation"), f"{out}/placed"
    )
    files.write_cells_text(cells, f"{out}/cells")
    return cells


def clip_placed_images(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every state from the raster files table, by the positions that the images carry."""
    images, vertices = tables.read_raster_files(spark, root), tables.read_zone_vertices(spark, root)
    return clip_images(images, vertices, workspace(spark, "placed-cells"))


def load_cells(spark: SparkSession, text: str, out: str, url: str | None = None, table: str = "cells",
               properties: dict | None = None) -> DataFrame:
    """Load the ``state,elevation`` lines at ``text`` into the cell table at ``out``, in place of an earlier one.

    ``id`` runs from 1 without gaps in order of state and elevation; equal lines all stay. So the table does
    not depend on the order of files and lines. Given a JDBC ``url``, the database table is replaced as well.
    """
    cells = files.read_cells_text(spark, text)
    group = F.floor(F.col("elevation") / NUMBERED_METRES)
    numbered = common.save_in_workspace(number_counted(cells, ["state", "elevation"], ["state", group]), "cell-ids")
    assert_constraints(numbered, unique=["id"], not_null=["id", "state", "elevation"])
    stored = common.save(numbered, out)
    if url:
        jdbc.replace_table(stored, url, table, properties, column_types="state VARCHAR(20)")
    return stored


def load_cell_table(spark: SparkSession, root: str) -> DataFrame:
    """The numbered cell table from the text that the elevation images were turned into."""
    out = workspace(spark, "image-cells")
    cells_from_images(tables.read_raster_files(spark, root), out)
    return load_cells(spark, f"{out}/cells", f"{out}/table")
