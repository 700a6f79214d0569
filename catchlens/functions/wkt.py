"""WKT polygon text to nested coordinate arrays, with built-in column functions only.

A shape is ``array<array<array<struct<x: double, y: double>>>>``: parts, then
rings (shell first, holes after, in text order), then points in text order.
``POLYGON`` gives one part and ``MULTIPOLYGON`` one per polygon; ``EMPTY``
gives an empty list. Text that is not a polygon or multipolygon gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
SHAPE_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(POINT_TYPE)))

# A decimal number as WKT writes it, and a 2-D point.
_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_POINT = rf"^{_NUMBER} {_NUMBER}$"


def normalize_wkt(text: Column) -> Column:
    """Upper-case, single blanks, and no blanks next to parentheses or commas."""
    squeezed = F.regexp_replace(F.trim(text), r"\s+", " ")
    return F.upper(F.regexp_replace(squeezed, r" ?([(),]) ?", "$1"))


def _ring(text: Column) -> Column:
    return F.transform(
        F.split(text, ","),
        lambda pt: F.struct(
            F.split(pt, " ").getItem(0).try_cast("double").alias("x"),
            F.split(pt, " ").getItem(1).try_cast("double").alias("y"),
        ),
    )


def _rings_ok(text: Column) -> Column:
    return F.forall(F.split(text, r"\),\("), lambda r: F.forall(F.split(r, ","), lambda pt: pt.rlike(_POINT)))


def parse_wkt(text: Column) -> Column:
    """Parse WKT ``POLYGON`` / ``MULTIPOLYGON`` text into a shape column."""
    t = normalize_wkt(text)
    is_multi = t.startswith("MULTIPOLYGON")
    multi_body = F.substring(t, 13, 1 << 30)
    poly_body = F.substring(t, 8, 1 << 30)

    empty_shape = F.array().cast(SHAPE_TYPE)

    # POLYGON((..),(..)): strip "((" and "))", split rings, then points.
    poly_inner = F.regexp_extract(poly_body, r"^\(\((.*)\)\)$", 1)
    poly_ok = poly_body.rlike(r"^\(\(.*\)\)$") & _rings_ok(poly_inner)
    poly_shape = F.array(F.transform(F.split(poly_inner, r"\),\("), _ring))

    # MULTIPOLYGON(((..)),((..))): strip "(((" and ")))", split parts, rings, points.
    multi_inner = F.regexp_extract(multi_body, r"^\(\(\((.*)\)\)\)$", 1)
    multi_parts = F.split(multi_inner, r"\)\),\(\(")
    multi_ok = multi_body.rlike(r"^\(\(\(.*\)\)\)$") & F.forall(multi_parts, _rings_ok)
    multi_shape = F.transform(multi_parts, lambda p: F.transform(F.split(p, r"\),\("), _ring))

    return (
        F.when(t.isNull(), F.lit(None).cast(SHAPE_TYPE))
        .when(t.isin("POLYGON EMPTY", "MULTIPOLYGON EMPTY"), empty_shape)
        .when(is_multi & multi_ok, multi_shape)
        .when(t.startswith("POLYGON") & ~is_multi & poly_ok, poly_shape)
        .otherwise(F.lit(None).cast(SHAPE_TYPE))
    )


def point_count(shape: Column) -> Column:
    """Total number of points over all parts and rings; NULL for a NULL shape."""
    return F.when(shape.isNotNull(), F.size(F.flatten(F.flatten(shape))))


def bounding_box(shape: Column) -> list[Column]:
    """``min_x, min_y, max_x, max_y`` of a shape; all NULL for a NULL or empty shape."""
    pts = F.flatten(F.flatten(shape))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return [
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    ]


def region_wkt(ring_text: str) -> str:
    """A drawn region (``"x y,x y,..."``) as multipolygon WKT.

    The text is spliced between ``(((`` and ``)))``, so ``),(`` inside it
    starts a hole and ``)),((`` a further part.
    """
    return f"MULTIPOLYGON((({ring_text})))"
