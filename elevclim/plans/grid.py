"""Elevation grid jobs: pixels, clipping to states, per-state rasters, checks and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elevclim.functions.bands import band_label, elevation_band
from elevclim.operators.numbering import number_rows
from elevclim.operators.quality import assert_constraints
from elevclim.operators.raster import crop_to_boxes, raster_quality, ring_checks, strips_to_pixels
from elevclim.plans import common
from elevclim.session import workspace
from elevclim.sources import files, jdbc, schemas, tables
from elevclim.plans.sql_common import CELL_VIEWS, with_views

CELL_COLUMNS = schemas.CELLS.fieldNames()
CELL_KEY = ["row_idx", "col_idx"]

# Grid rows that are numbered together: the running total then covers few blocks.
NUMBERED_ROWS = 64


def raster_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every pixel of every strip with its grid position and centre, nothing filtered."""
    return strips_to_pixels(tables.read_raster_strips(spark, root))


def publish_cells(spark: SparkSession, root: str, out: str, text_out: str | None = None) -> DataFrame:
    """Clip all states in one job, keep usable elevations, replace the cell table at ``out``
    (and the ``state,elevation`` text at ``text_out``) and return the stored table."""
    stored = common.save(common.cells(spark, root).select(*CELL_COLUMNS), out)
    if text_out:
        files.write_cells_text(stored, text_out)
    return stored


def build_cells(spark: SparkSession, root: str) -> DataFrame:
    """The national grid clipped to the state boundaries by the even-odd rule, keeping land
    cells strictly between 0 and 4500 m: one row per cell with its upper-case state."""
    return publish_cells(spark, root, workspace(spark, "cells"), workspace(spark, "cells-text"))


def crop_state_rasters(spark: SparkSession, root: str) -> DataFrame:
    """One raster per state: every pixel of the state's bounding box, outside pixels set to
    -999, written in one folder per state."""
    cropped = crop_to_boxes(tables.read_raster_strips(spark, root), tables.read_zone_vertices(spark, root))
    return common.save_in_workspace(cropped, "state-rasters", partition_by="state").select(
        "state", "row_idx", "col_idx", "elevation"
    )


def number_cells(cells: DataFrame) -> DataFrame:
    """Cells with ids 1..n in order of state, row and column, numbered per state and block of
    ``NUMBERED_ROWS`` rows and offset by a running total of block sizes."""
    block = F.floor(F.col("row_idx") / NUMBERED_ROWS)
    numbered = number_rows(cells, order=["state", "row_idx", "col_idx"], buckets=["state", block])
    return numbered.select("id", *CELL_COLUMNS)


def export_cells(spark: SparkSession, root: str, url: str | None = None, table: str = "cells",
                 properties: dict | None = None) -> DataFrame:
    """Number the clipped cells, check that ids are unique and no column is NULL, and, given a
    JDBC ``url``, replace the database cell table with declared column types."""
    numbered = common.save_in_workspace(number_cells(common.cells(spark, root)), "cell-ids")
    assert_constraints(numbered, unique=["id"], not_null=["id", *CELL_COLUMNS])
    if url:
        jdbc.replace_table(numbered, url, table, properties, column_types="state VARCHAR(20)")
    return numbered


def load_cells_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the cells as headerless ``state,elevation`` text and load the text back with a
    fixed schema, as the cell loader receives it."""
    out = workspace(spark, "cells-text")
    files.write_cells_text(common.cells(spark, root), out)
    return files.read_cells_text(spark, out)


def raster_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raster file: strips, pixels and the no-data, NaN, low, high and usable counts."""
    return raster_quality(tables.read_raster_strips(spark, root))


def zone_ring_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per state and ring: vertex count, closure, shoelace area and bounding box."""
    return ring_checks(tables.read_zone_vertices(spark, root))


def state_cell_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per state with cells: cell count, land area in km2 and elevation range, with its name."""
    per_state = common.cells(spark, root, keep_dx=True).groupBy("state").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum(F.col("dx") * F.col("dx") / 1_000_000).alias("area_km2"),
        F.avg("elevation").alias("mean_elevation"),
        F.min("elevation").alias("min_elevation"),
        F.max("elevation").alias("max_elevation"),
    )
    names = common.state_names(spark, root).select(F.upper("state").alias("_code"), "state_name")
    joined = per_state.join(names, F.upper(per_state["state"]) == names["_code"], "left")
    return joined.select(
        "state", "state_name", "cells", "area_km2", "mean_elevation", "min_elevation", "max_elevation"
    )


def state_hypsometry(spark: SparkSession, root: str) -> DataFrame:
    """Each state's cells over 200 m bands: count and share of the state's cells."""
    per_band = common.cells(spark, root).groupBy("state", elevation_band(F.col("elevation")).alias("band")).agg(
        F.count(F.lit(1)).alias("cells")
    )
    state_total = F.sum("cells").over(Window.partitionBy("state"))
    return per_band.select(
        "state", "band", band_label(F.col("band")).alias("band_label"), "cells",
        (F.col("cells") / state_total).alias("share"),
    )


def approx_cell_elevation_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per state: exact cell count and approximate median and 95th percentile of elevation,
    from mergeable quantile sketches (rank error <= 1/accuracy)."""
    q = F.percentile_approx("elevation", [0.5, 0.95], accuracy)
    per_state = common.cells(spark, root).groupBy("state").agg(F.count(F.lit(1)).alias("cells"), q.alias("_q"))
    return per_state.select("state", "cells", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p95"))


# Reference SQL (DuckDB) for the jobs above, over the input tables as views. Clipping is
# stated per pixel: a pixel is inside a zone when an odd number of the zone's edges cross the
# ray east of its centre.

RASTER_TO_CELLS_SQL = with_views(CELL_VIEWS) + "SELECT row_idx, col_idx, x, y, elevation FROM pixels"

BUILD_CELLS_SQL = with_views(CELL_VIEWS) + "SELECT state, row_idx, col_idx, x, y, elevation FROM cells"

LOAD_CELLS_CSV_SQL = with_views(CELL_VIEWS) + "SELECT state, elevation FROM cells"

EXPORT_CELLS_SQL = with_views(CELL_VIEWS) + """
SELECT CAST(row_number() OVER (ORDER BY state, row_idx, col_idx) AS BIGINT) AS id,
       state, row_idx, col_idx, x, y, elevation
FROM cells"""

CROP_STATE_RASTERS_SQL = with_views(CELL_VIEWS) + """
, boxes AS (
  SELECT upper(state) AS zone, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
  FROM zone_vertices GROUP BY 1
), in_box AS (
  SELECT b.zone, p.row_idx, p.col_idx, p.elevation
  FROM pixels p JOIN boxes b ON p.x BETWEEN b.min_x AND b.max_x AND p.y BETWEEN b.min_y AND b.max_y
)
SELECT i.zone AS state, i.row_idx, i.col_idx,
       CASE WHEN n.zone IS NOT NULL THEN i.elevation ELSE -999 END AS elevation
FROM in_box i LEFT JOIN inside n ON n.row_idx = i.row_idx AND n.col_idx = i.col_idx AND n.zone = i.zone"""

RASTER_QUALITY_REPORT_SQL = """
SELECT source, count(*) AS strips, sum(pixels) AS pixels, sum(nodata) AS nodata_pixels, sum(nan) AS nan_pixels,
       sum(low) AS low_pixels, sum(high) AS high_pixels, sum(valid) AS valid_pixels,
       min(min_valid) AS min_valid, max(max_valid) AS max_valid
FROM (
  SELECT s.source, s.row_idx, s.col0, any_value(len(s.pixels)) AS pixels,
         count(*) FILTER (WHERE NOT isnan(v) AND v = -999) AS nodata,
         count(*) FILTER (WHERE isnan(v)) AS nan,
         count(*) FILTER (WHERE NOT isnan(v) AND v <> -999 AND v <= 0) AS low,
         count(*) FILTER (WHERE NOT isnan(v) AND v >= 4500) AS high,
         count(*) FILTER (WHERE NOT isnan(v) AND v > 0 AND v < 4500) AS valid,
         min(v) FILTER (WHERE NOT isnan(v) AND v > 0 AND v < 4500) AS min_valid,
         max(v) FILTER (WHERE NOT isnan(v) AND v > 0 AND v < 4500) AS max_valid
  FROM raster_strips s, unnest(s.pixels) AS t(v)
  GROUP BY s.source, s.row_idx, s.col0
) GROUP BY source"""

ZONE_RING_CHECKS_SQL = """
SELECT state, ring, count(*) AS vertices,
       (arg_min(x, seq) = arg_max(x, seq) AND arg_min(y, seq) = arg_max(y, seq)) AS closed,
       abs(sum(x * ny - nx * y)) / 2 AS area,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM (
  SELECT *, coalesce(lead(x) OVER w, first_value(x) OVER w) AS nx,
            coalesce(lead(y) OVER w, first_value(y) OVER w) AS ny
  FROM zone_vertices WINDOW w AS (PARTITION BY state, ring ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) GROUP BY state, ring"""

STATE_CELL_STATS_SQL = with_views(CELL_VIEWS) + """
SELECT c.state, n.state_name, count(*) AS cells, sum(c.dx * c.dx / 1000000) AS area_km2,
       avg(c.elevation) AS mean_elevation, min(c.elevation) AS min_elevation, max(c.elevation) AS max_elevation
FROM cells c LEFT JOIN state_names n ON upper(n.state) = upper(c.state)
GROUP BY c.state, n.state_name"""

STATE_HYPSOMETRY_SQL = with_views(CELL_VIEWS) + """
SELECT state, band,
       CASE WHEN band = 1 THEN '0-200' ELSE CAST(200 * (band - 1) + 1 AS VARCHAR) || '-' || CAST(200 * band AS VARCHAR) END
         AS band_label,
       cells, cells / sum(cells) OVER (PARTITION BY state) AS share
FROM (SELECT state, CAST(ceil(elevation / 200) AS INTEGER) AS band, count(*) AS cells FROM cells GROUP BY 1, 2)"""
