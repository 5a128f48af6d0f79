"""Binary elevation rasters: a folder of tile files decoded into pixel strips on executors.

A tile file is a NumPy ``.npz`` archive holding band 1 as ``pixels`` (a 2-D array whose row 0
is the tile's southern row) and its placement: ``row0`` and ``col0`` (grid row and column of
the first pixel), ``x0`` and ``y0`` (centre of that pixel) and ``dx`` (pixel size). Files are
listed and read by Spark's ``binaryFile`` source, so only matching files are loaded, each by
one task; a file is read whole, so large rasters should arrive as tiles.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.sources.schemas import RASTER_STRIPS


def encode_tile(pixels: np.ndarray, row0: int, col0: int, x0: float, y0: float, dx: float) -> bytes:
    """The bytes of a tile file for ``pixels`` placed at grid row ``row0``, column ``col0``."""
    buf = io.BytesIO()
    np.savez(buf, pixels=np.asarray(pixels, dtype=np.float64), row0=row0, col0=col0, x0=x0, y0=y0, dx=dx)
    return buf.getvalue()


def read_rasters(spark: SparkSession, folder: str, glob: str = "*.npz",
                 decode: Callable[[bytes], dict] | None = None) -> DataFrame:
    """One strip per grid row of every tile file in ``folder`` matching ``glob``:
    ``source`` (file name), ``row_idx``, ``col0``, ``x0``, ``y``, ``dx`` and ``pixels``.

    ``decode`` turns a file's bytes into the dict of arrays described above; the default reads
    the ``.npz`` layout. It runs on executors inside ``mapInArrow``, one file at a time.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
        .select(F.substring_index("path", "/", -1).alias("source"), "content")
    )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow arrays are built from NumPy directly, so NaN pixels stay NaN (a pandas round
        # trip would turn NaN inside lists into nulls).
        for batch in batches:
            sources = batch.column("source").to_pylist()
            contents = batch.column("content").to_pylist()
            for source, content in zip(sources, contents):
                if decode is not None:
                    tile = decode(bytes(content))
                else:
                    with np.load(io.BytesIO(bytes(content))) as archive:
                        tile = {k: archive[k] for k in archive.files}
                grid = np.ascontiguousarray(np.asarray(tile["pixels"], dtype=np.float64))
                n_rows, width = grid.shape
                rows = np.arange(n_rows)
                dx = float(tile["dx"])
                offsets = pa.array(np.arange(n_rows + 1, dtype=np.int32) * width, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([source] * n_rows, pa.string()),
                        pa.array((int(tile["row0"]) + rows).astype(np.int32), pa.int32()),
                        pa.array(np.full(n_rows, int(tile["col0"]), dtype=np.int32), pa.int32()),
                        pa.array(np.full(n_rows, float(tile["x0"])), pa.float64()),
                        pa.array(float(tile["y0"]) + rows * dx, pa.float64()),
                        pa.array(np.full(n_rows, dx), pa.float64()),
                        pa.ListArray.from_arrays(offsets, pa.array(grid.ravel(), pa.float64())),
                    ],
                    names=RASTER_STRIPS.fieldNames(),
                )

    return files.mapInArrow(decode_files, RASTER_STRIPS)
