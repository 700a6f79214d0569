"""Planar segment predicates as column expressions.

Coordinates are planar doubles (x = longitude, y = latitude); no wrapping at
the date line. Every predicate is exact on its inputs: orientation signs are
compared with zero, never with a tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    """Twice the signed area of triangle abc: > 0 left turn, < 0 right turn, 0 collinear."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def sign(v: Column) -> Column:
    return F.signum(v)


def within_box(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
    """p lies in the closed bounding box of segment ab."""
    return (
        (px >= F.least(ax, bx))
        & (px <= F.greatest(ax, bx))
        & (py >= F.least(ay, by))
        & (py <= F.greatest(ay, by))
    )


def with_orientations(df: DataFrame, a: str = "a_", b: str = "b_") -> DataFrame:
    """Add the orientation signs ``o1..o4`` of segments ``a`` (``{a}x1..{a}y2``) and ``b``.

    The signs are materialised as columns so that the predicates built on
    them stay small expressions over column references, which keeps the
    generated code compact.
    """
    p1x, p1y, p2x, p2y = (F.col(f"{a}{c}") for c in ("x1", "y1", "x2", "y2"))
    q1x, q1y, q2x, q2y = (F.col(f"{b}{c}") for c in ("x1", "y1", "x2", "y2"))
    return df.select(
        "*",
        sign(orient(p1x, p1y, p2x, p2y, q1x, q1y)).alias("o1"),
        sign(orient(p1x, p1y, p2x, p2y, q2x, q2y)).alias("o2"),
        sign(orient(q1x, q1y, q2x, q2y, p1x, p1y)).alias("o3"),
        sign(orient(q1x, q1y, q2x, q2y, p2x, p2y)).alias("o4"),
    )


class Segments:
    """Predicates between segment p (columns ``{a}x1..{a}y2``) and q (``{b}x1..``).

    Expects the orientation columns added by :func:`with_orientations`.
    """

    def __init__(self, a: str = "a_", b: str = "b_"):
        self.p = tuple(F.col(f"{a}{c}") for c in ("x1", "y1", "x2", "y2"))
        self.q = tuple(F.col(f"{b}{c}") for c in ("x1", "y1", "x2", "y2"))
        self.o1, self.o2, self.o3, self.o4 = (F.col(c) for c in ("o1", "o2", "o3", "o4"))

    def proper_cross(self) -> Column:
        """The segments cross at a single point interior to both."""
        return (self.o1 * self.o2 < 0) & (self.o3 * self.o4 < 0)

    def _ends_on(self) -> tuple[Column, Column, Column, Column]:
        p1x, p1y, p2x, p2y = self.p
        q1x, q1y, q2x, q2y = self.q
        return (
            (self.o1 == 0) & within_box(p1x, p1y, p2x, p2y, q1x, q1y),
            (self.o2 == 0) & within_box(p1x, p1y, p2x, p2y, q2x, q2y),
            (self.o3 == 0) & within_box(q1x, q1y, q2x, q2y, p1x, p1y),
            (self.o4 == 0) & within_box(q1x, q1y, q2x, q2y, p2x, p2y),
        )

    def touch(self) -> Column:
        """The closed segments share at least one point."""
        q1_on_p, q2_on_p, p1_on_q, p2_on_q = self._ends_on()
        return self.proper_cross() | q1_on_p | q2_on_p | p1_on_q | p2_on_q

    def collinear_overlap(self) -> Column:
        """The segments lie on one line and share a piece of positive length."""
        p1x, p1y, p2x, p2y = self.p
        q1x, q1y, q2x, q2y = self.q
        # Project on the dominant axis of p to compare the two extents.
        use_x = F.abs(p2x - p1x) >= F.abs(p2y - p1y)
        pa = F.when(use_x, F.least(p1x, p2x)).otherwise(F.least(p1y, p2y))
        pb = F.when(use_x, F.greatest(p1x, p2x)).otherwise(F.greatest(p1y, p2y))
        qa = F.when(use_x, F.least(q1x, q2x)).otherwise(F.least(q1y, q2y))
        qb = F.when(use_x, F.greatest(q1x, q2x)).otherwise(F.greatest(q1y, q2y))
        return (self.o1 == 0) & (self.o2 == 0) & (F.least(pb, qb) > F.greatest(pa, qa))

    def contact_point(self) -> Column:
        """A shared point of segments that touch without crossing: an end point on the other."""
        p1x, p1y, p2x, p2y = self.p
        q1x, q1y, _, _ = self.q
        q2x, q2y = self.q[2], self.q[3]
        q1_on_p, q2_on_p, p1_on_q, _ = self._ends_on()
        return (
            F.when(q1_on_p, F.struct(q1x.alias("x"), q1y.alias("y")))
            .when(q2_on_p, F.struct(q2x.alias("x"), q2y.alias("y")))
            .when(p1_on_q, F.struct(p1x.alias("x"), p1y.alias("y")))
            .otherwise(F.struct(p2x.alias("x"), p2y.alias("y")))
        )


def ray_crosses(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """The ray from p towards +x crosses edge (x1, y1)-(x2, y2) (half-open rule)."""
    straddles = (y1 > py) != (y2 > py)
    x_at = x1 + F.try_divide((py - y1) * (x2 - x1), y2 - y1)
    return straddles & (px < x_at)


def on_segment(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """p lies on the closed segment."""
    return (orient(x1, y1, x2, y2, px, py) == 0) & within_box(x1, y1, x2, y2, px, py)


def segments_touch(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y) -> Column:
    """Closed segments p and q share at least one point (for use inside array lambdas)."""
    o1 = sign(orient(p1x, p1y, p2x, p2y, q1x, q1y))
    o2 = sign(orient(p1x, p1y, p2x, p2y, q2x, q2y))
    o3 = sign(orient(q1x, q1y, q2x, q2y, p1x, p1y))
    o4 = sign(orient(q1x, q1y, q2x, q2y, p2x, p2y))
    return (
        ((o1 * o2 < 0) & (o3 * o4 < 0))
        | ((o1 == 0) & within_box(p1x, p1y, p2x, p2y, q1x, q1y))
        | ((o2 == 0) & within_box(p1x, p1y, p2x, p2y, q2x, q2y))
        | ((o3 == 0) & within_box(q1x, q1y, q2x, q2y, p1x, p1y))
        | ((o4 == 0) & within_box(q1x, q1y, q2x, q2y, p2x, p2y))
    )


def shape_edges(shape: Column) -> Column:
    """All edges of a shape as ``array<struct<x1, y1, x2, y2>>`` (rings of two or more points)."""
    rings = F.filter(F.flatten(shape), lambda r: F.size(r) >= 2)
    return F.flatten(
        F.transform(
            rings,
            lambda r: F.transform(
                F.sequence(F.lit(0), F.size(r) - 2),
                lambda i: F.struct(
                    r[i]["x"].alias("x1"), r[i]["y"].alias("y1"), r[i + 1]["x"].alias("x2"), r[i + 1]["y"].alias("y2")
                ),
            ),
        )
    )


def inside_or_on(px: Column, py: Column, edge_list: Column) -> Column:
    """Point p lies on an edge of the list, or inside it by the even-odd rule."""
    crossings = F.aggregate(
        edge_list,
        F.lit(0),
        lambda acc, e: acc + ray_crosses(px, py, e["x1"], e["y1"], e["x2"], e["y2"]).cast("int"),
    )
    on_edge = F.exists(edge_list, lambda e: on_segment(px, py, e["x1"], e["y1"], e["x2"], e["y2"]))
    return on_edge | (crossings % 2 == 1)
