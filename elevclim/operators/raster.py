"""Elevation grid operators: strips to pixels, boundary edges, clipping to zones.

Clipping uses the even-odd rule on horizontal scanlines. A strip's pixels share one ``y``, so
the edges a pixel's ray could cross depend only on its grid row: edges are joined to grid rows
(not to pixels) through an equi-join on a y bucket, giving each row's sorted crossing points
per zone. Pixels are then produced straight from the spans between crossings, so no pixel is
ever paired with an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from elevclim.functions.geometry import crossing_x, crosses_scanline, odd_count_right_of
from elevclim.settings import CELL_HIGH, CELL_LOW, NODATA

# Height of one y bucket of the edge-to-row equi-join, in grid coordinate units (metres for
# a projected grid). An edge is repeated once per bucket it spans.
Y_BUCKET = 10_000.0


def strips_to_pixels(strips: DataFrame) -> DataFrame:
    """One row per pixel: ``col_idx = col0 + k``, centre ``x = x0 + k * dx``, the strip's ``y``,
    and the stored value as ``elevation`` (no-data and NaN included)."""
    exploded = strips.select("row_idx", "col0", "x0", "y", "dx", F.posexplode("pixels").alias("k", "elevation"))
    return exploded.select(
        "row_idx",
        (F.col("col0") + F.col("k")).cast("int").alias("col_idx"),
        (F.col("x0") + F.col("k") * F.col("dx")).alias("x"),
        "y",
        "elevation",
    )


def usable_elevation(col: F.Column, low: float = CELL_LOW, high: float = CELL_HIGH) -> F.Column:
    """Strictly between ``low`` and ``high``; drops -999 no-data, NaN, ``low`` and ``high``."""
    return (~F.isnan(col)) & (col > low) & (col < high)


def zone_edges(vertices: DataFrame) -> DataFrame:
    """Non-horizontal edges of every ring, ends ordered by y: ``zone, x_low, y_low, x_high, y_high``.

    Consecutive vertices in ``seq`` order form the edges; the rings are closed, so the last
    vertex repeats the first. The zone code is upper-cased. A repeated vertex row only adds a
    zero-length edge, which the horizontal-edge filter drops, so no de-duplication is needed.
    """
    ring = Window.partitionBy("state", "ring").orderBy("seq")
    pts = vertices.select(
        F.upper("state").alias("zone"),
        "x",
        "y",
        F.lead("x").over(ring).alias("x2"),
        F.lead("y").over(ring).alias("y2"),
    )
    edges = pts.filter(F.col("x2").isNotNull() & (F.col("y") != F.col("y2")))
    low_first = F.col("y") < F.col("y2")
    return edges.select(
        "zone",
        F.when(low_first, F.col("x")).otherwise(F.col("x2")).alias("x_low"),
        F.when(low_first, F.col("y")).otherwise(F.col("y2")).alias("y_low"),
        F.when(low_first, F.col("x2")).otherwise(F.col("x")).alias("x_high"),
        F.when(low_first, F.col("y2")).otherwise(F.col("y")).alias("y_high"),
    )


def _bucket(col: F.Column, size: float) -> F.Column:
    return F.floor(col / F.lit(size)).cast("long")


def row_crossings(rows: DataFrame, edges: DataFrame, bucket: float) -> DataFrame:
    """Per grid row and zone, the sorted x positions where the row's centre line crosses the
    zone's edges: ``row_idx, zone, xs``.

    Each edge is repeated once per y bucket it spans, and rows meet edges by an equi-join on
    the bucket, never by a cross join.
    """
    spread = edges.withColumn(
        "_b", F.explode(F.sequence(_bucket(F.col("y_low"), bucket), _bucket(F.col("y_high"), bucket)))
    )
    keyed = rows.withColumn("_b", _bucket(F.col("y"), bucket))
    hits = keyed.join(spread, "_b").filter(crosses_scanline(F.col("y"), F.col("y_low"), F.col("y_high")))
    xs = crossing_x(F.col("y"), F.col("x_low"), F.col("y_low"), F.col("x_high"), F.col("y_high"))
    return hits.groupBy("row_idx", "y", "zone").agg(F.array_sort(F.collect_list(xs)).alias("xs"))


def grid_rows(strips: DataFrame) -> DataFrame:
    """Distinct grid rows with their centre line y."""
    return strips.select("row_idx", "y").distinct()


def inside_spans(crossings: DataFrame) -> DataFrame:
    """Spans ``[x_start, x_end)`` between the 1st and 2nd, 3rd and 4th ... crossing of a row:
    the x ranges whose ray to the east crosses the zone's edges an odd number of times."""
    pairs = F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1)
    spans = crossings.filter(F.size("xs") >= 2).select(
        "row_idx",
        "zone",
        F.explode(
            F.transform(
                pairs,
                lambda i: F.struct(
                    F.element_at("xs", i * 2 + 1).alias("x_start"),
                    F.element_at("xs", i * 2 + 2).alias("x_end"),
                ),
            )
        ).alias("span"),
    )
    return spans.select("row_idx", "zone", "span.x_start", "span.x_end").filter(
        F.col("x_start") < F.col("x_end")
    )


def clip_to_zones(strips: DataFrame, vertices: DataFrame, keep_dx: bool = False,
                  bucket: float = Y_BUCKET) -> DataFrame:
    """Pixels whose centre lies inside a zone by the even-odd rule over all its rings, one row
    per pixel and zone: ``state, row_idx, col_idx, x, y, elevation`` (and ``dx``).

    Holes and islands follow from the rule. Zones that do not overlap give each pixel at most
    one zone; a shared border is computed identically by both neighbours. Values are not
    filtered here.
    """
    edges = zone_edges(vertices)
    spans = inside_spans(row_crossings(grid_rows(strips), edges, bucket))
    n = F.size("pixels")
    last_x = F.col("x0") + (n - 1) * F.col("dx")
    matched = strips.join(spans, "row_idx").filter(
        (F.col("x_end") > F.col("x0")) & (F.col("x_start") <= last_x)
    )
    k_lo = F.greatest(F.lit(0), F.ceil((F.col("x_start") - F.col("x0")) / F.col("dx")).cast("int") - 1)
    k_hi = F.least(n - 1, F.ceil((F.col("x_end") - F.col("x0")) / F.col("dx")).cast("int"))
    ranged = matched.select(
        "zone", "row_idx", "col0", "x0", "y", "dx", "pixels", "x_start", "x_end",
        k_lo.alias("_k_lo"), k_hi.alias("_k_hi"),
    ).filter(F.col("_k_lo") <= F.col("_k_hi"))
    pixels = ranged.withColumn("_k", F.explode(F.sequence("_k_lo", "_k_hi"))).withColumn(
        "x", F.col("x0") + F.col("_k") * F.col("dx")
    )
    inside = pixels.filter((F.col("x") >= F.col("x_start")) & (F.col("x") < F.col("x_end")))
    cols = [
        F.col("zone").alias("state"),
        "row_idx",
        (F.col("col0") + F.col("_k")).cast("int").alias("col_idx"),
        "x",
        "y",
        F.element_at("pixels", F.col("_k") + 1).alias("elevation"),
    ]
    if keep_dx:
        cols.append("dx")
    return inside.select(*cols)


def land_cells(strips: DataFrame, vertices: DataFrame, keep_dx: bool = False,
               bucket: float = Y_BUCKET) -> DataFrame:
    """Clipped pixels of usable elevation: the cell table."""
    return clip_to_zones(strips, vertices, keep_dx, bucket).filter(usable_elevation(F.col("elevation")))


def zone_boxes(vertices: DataFrame) -> DataFrame:
    """Bounding box of each zone over all its rings."""
    return vertices.groupBy(F.upper("state").alias("zone")).agg(
        F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y")
    )


def crop_to_boxes(strips: DataFrame, vertices: DataFrame, nodata: float = NODATA,
                  bucket: float = Y_BUCKET) -> DataFrame:
    """For each zone, every pixel whose centre lies in the zone's bounding box (edges included):
    the pixel's value when the centre is inside the zone, else ``nodata``. Values inside the
    zone are kept as they are, no-data and NaN included."""
    edges = zone_edges(vertices)
    boxes = zone_boxes(vertices)
    boxes_spread = boxes.withColumn(
        "_b", F.explode(F.sequence(_bucket(F.col("min_y"), bucket), _bucket(F.col("max_y"), bucket)))
    )
    rows = grid_rows(strips).withColumn("_b", _bucket(F.col("y"), bucket))
    row_boxes = rows.join(boxes_spread, "_b").filter(F.col("y").between(F.col("min_y"), F.col("max_y"))).drop("_b")
    crossings = row_crossings(grid_rows(strips), edges, bucket).select("row_idx", "zone", "xs")
    plan = row_boxes.join(crossings, ["row_idx", "zone"], "left").withColumn(
        "xs", F.coalesce(F.col("xs"), F.array().cast("array<double>"))
    )
    plan = plan.drop("y")
    n = F.size("pixels")
    last_x = F.col("x0") + (n - 1) * F.col("dx")
    matched = strips.join(plan, "row_idx").filter((F.col("max_x") >= F.col("x0")) & (F.col("min_x") <= last_x))
    k_lo = F.greatest(F.lit(0), F.ceil((F.col("min_x") - F.col("x0")) / F.col("dx")).cast("int") - 1)
    k_hi = F.least(n - 1, F.floor((F.col("max_x") - F.col("x0")) / F.col("dx")).cast("int") + 1)
    ranged = matched.withColumn("_k_lo", k_lo).withColumn("_k_hi", k_hi).filter(F.col("_k_lo") <= F.col("_k_hi"))
    pixels = ranged.withColumn("_k", F.explode(F.sequence("_k_lo", "_k_hi"))).withColumn(
        "x", F.col("x0") + F.col("_k") * F.col("dx")
    )
    in_box = pixels.filter(F.col("x").between(F.col("min_x"), F.col("max_x")))
    value = F.element_at("pixels", F.col("_k") + 1)
    return in_box.select(
        F.col("zone").alias("state"),
        "row_idx",
        (F.col("col0") + F.col("_k")).cast("int").alias("col_idx"),
        F.when(odd_count_right_of(F.col("x"), F.col("xs")), value).otherwise(F.lit(nodata)).alias("elevation"),
    )


def raster_quality(strips: DataFrame, low: float = CELL_LOW, high: float = CELL_HIGH, nodata: float = NODATA) -> DataFrame:
    """Per source file: strips, pixels and a count of each pixel class (no-data, NaN, low,
    high, valid), plus the smallest and largest valid pixel. Counted on the arrays with
    higher-order functions, so no pixel row is materialized."""
    p = F.col("pixels")

    def count(pred):
        return F.size(F.filter(p, pred))

    valid = F.filter(p, lambda v: (~F.isnan(v)) & (v > low) & (v < high))
    per_strip = strips.select(
        "source",
        F.size(p).alias("_pixels"),
        count(lambda v: (~F.isnan(v)) & (v == nodata)).alias("_nodata"),
        count(lambda v: F.isnan(v)).alias("_nan"),
        count(lambda v: (~F.isnan(v)) & (v != nodata) & (v <= low)).alias("_low"),
        count(lambda v: (~F.isnan(v)) & (v >= high)).alias("_high"),
        F.size(valid).alias("_valid"),
        F.array_min(valid).alias("_min"),
        F.array_max(valid).alias("_max"),
    )
    return per_strip.groupBy("source").agg(
        F.count(F.lit(1)).alias("strips"),
        F.sum("_pixels").cast("long").alias("pixels"),
        F.sum("_nodata").cast("long").alias("nodata_pixels"),
        F.sum("_nan").cast("long").alias("nan_pixels"),
        F.sum("_low").cast("long").alias("low_pixels"),
        F.sum("_high").cast("long").alias("high_pixels"),
        F.sum("_valid").cast("long").alias("valid_pixels"),
        F.min("_min").alias("min_valid"),
        F.max("_max").alias("max_valid"),
    )


def ring_checks(vertices: DataFrame) -> DataFrame:
    """Per zone (as written) and ring: vertex count, closure, shoelace area and bounding box."""
    ordered = Window.partitionBy("state", "ring").orderBy("seq")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pts = vertices.select(
        "state", "ring", "seq", "x", "y",
        F.coalesce(F.lead("x").over(ordered), F.first("x").over(whole)).alias("_nx"),
        F.coalesce(F.lead("y").over(ordered), F.first("y").over(whole)).alias("_ny"),
    )
    return pts.groupBy("state", "ring").agg(
        F.count(F.lit(1)).alias("vertices"),
        (
            (F.min_by("x", "seq") == F.max_by("x", "seq")) & (F.min_by("y", "seq") == F.max_by("y", "seq"))
        ).alias("closed"),
        (F.abs(F.sum(F.col("x") * F.col("_ny") - F.col("_nx") * F.col("y"))) / 2).alias("area"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )
