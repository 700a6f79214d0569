"""Shares the surface of any area out over the squares of a regular grid.

The surface under a line between two meridians is an integral with a closed
form, so every edge of a polygon adds its own part to the squares that it
passes or lies above, and the parts of a closed ring add up to the surface
that it encloses in each square. No polygon is ever cut up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchlens.operators.spatial import edges, rings, shape_table, validity_of

SQUARE_DEGREES = 5

# Surfaces below this many square degrees are rounding errors of areas that only touch a square.
LEAST_SURFACE = 1e-11


def square_wkt(column: Column, row: Column, size: int = SQUARE_DEGREES) -> Column:
    """The square with its lower left corner at ``column, row`` (in squares), as the export writes cells."""
    x0, y0, x1, y1 = (v.cast("string") for v in (column * size, row * size, (column + 1) * size, (row + 1) * size))
    corners = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    points = [F.concat_ws(" ", *corner) for corner in corners]
    return F.concat(F.lit("POLYGON(("), F.concat_ws(",", *points), F.lit("))"))


def square_shares(areas: DataFrame, size: int = SQUARE_DEGREES) -> DataFrame:
    """How each area's surface is spread over the squares it overlaps: ``id_area``, ``square`` (WKT) and ``share``.

    ``areas`` has ``id_area`` and ``geom``. Coordinates are planar and go on
    past 180 degrees. Shares of an area add up to 1. Areas without a valid
    geometry or without surface have no rows.
    """
    shapes = shape_table(areas, "id_area", "geom")
    valid = shapes.join(validity_of(shapes).where("is_valid"), "gid", "left_semi")
    lines = edges(rings(valid)).where("x1 <> x2")
    lowest = lines.groupBy("gid").agg(F.floor(F.min(F.least("y1", "y2")) / size).alias("bottom"))
    cell = lambda v: F.floor(v / size)
    over = lines.join(lowest, "gid").select(
        "*", F.explode(F.sequence(cell(F.least("x1", "x2")), cell(F.greatest("x1", "x2")))).alias("column")
    )
    over = over.select("*", F.explode(F.sequence("bottom", cell(F.greatest("y1", "y2")))).alias("row"))
    # The part of the edge above this column of squares, in its own direction.
    clamp = lambda v, low: F.least(F.greatest(v, low), low + size)
    xa, xb = (clamp(F.col(x), F.col("column") * size) for x in ("x1", "x2"))
    height = lambda x: F.when(x == F.col("x1"), F.col("y1")).when(x == F.col("x2"), F.col("y2")).otherwise(
        F.col("y1") + (x - F.col("x1")) * (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1"))
    )
    over = over.select("gid", "part", "ring", "column", "row", (xb - xa).alias("width"), height(xa).alias("ya"), height(xb).alias("yb"))
    # Mean height of the line within the square: the integral of the clamped height over the heights passed.
    low = F.col("row") * size
    inside = lambda y: clamp(y, low) - low
    integral = lambda y: inside(y) * inside(y) / 2 + F.greatest(y - low - size, F.lit(0.0)) * size
    rise = F.col("yb") - F.col("ya")
    mean = F.when(F.abs(rise) < 1e-7, inside((F.col("ya") + F.col("yb")) / 2)).otherwise((integral(F.col("yb")) - integral(F.col("ya"))) / rise)
    by_ring = over.groupBy("gid", "part", "ring", "column", "row").agg(F.abs(F.sum(F.col("width") * mean)).alias("surface"))
    surface = F.sum(F.when(F.col("ring") == 0, F.col("surface")).otherwise(-F.col("surface")))
    by_square = by_ring.groupBy("gid", "column", "row").agg(surface.alias("surface")).where(F.col("surface") > LEAST_SURFACE)
    whole = by_square.groupBy("gid").agg(F.sum("surface").alias("whole"))
    square = square_wkt(F.col("column"), F.col("row"), size).alias("square")
    return by_square.join(whole, "gid").select(F.col("gid").alias("id_area"), square, (F.col("surface") / F.col("whole")).alias("share"))
