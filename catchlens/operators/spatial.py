"""Polygon validity and region intersection as Spark jobs over cell tables.

Geometry work never touches the fact tables. It runs on the distinct cells
(a dimension-sized set: the stored areas, or the distinct WKT texts of a grid
summary), and the facts are then filtered with an equi semi-join on the cell
key, which Spark plans as a hash join.

Shapes are checked with equi-joins on a spatial bucket instead of cross
products: for the validity self-join, edges of one shape are spread over the
tiles their segments pass through (tiles about the size of a typical edge);
for point-in-polygon tests, edges are spread over horizontal bands, since a
ray cast along +x needs every edge straddling the point's y. Two edges that
can meet always share a bucket, so the results are exact. Drawn regions are
few and small, so their edges are inlined into a single map-only pass over the
cells; many-to-many tests (cells touching cells) use a tile join of the
shapes' bounding boxes.

Validity follows the OGC Simple Features polygon rules: closed rings of at
least four distinct consecutive points, finite coordinates, no self-crossing
or self-touching ring, and rings that meet at single points only. Between two
such points a ring stays on one side of any other, so a probe on each piece
tells whether holes lie in their shell and outside each other, and parts
outside each other. The interior is connected if rings and the points where
they touch form no cycle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchlens.functions.geometry import (
    Segments,
    inside_or_on,
    on_segment,
    orient,
    ray_crosses,
    segments_touch,
    shape_edges,
    with_orientations,
)
from catchlens.functions.wkt import parse_wkt

# Edges per band of the point-in-polygon join: a shape of n edges gets
# n / EDGES_PER_BAND horizontal bands.
EDGES_PER_BAND = 8

# Tile size, in degrees, of the cell/region candidate join.
TILE_DEGREES = 10.0


# ---------------------------------------------------------------- shapes, rings, edges


def with_shapes(df: DataFrame, wkt_col: str = "geom") -> DataFrame:
    """Add the parsed ``shape`` of a WKT column."""
    return df.withColumn("shape", parse_wkt(F.col(wkt_col)))


def _dedupe(ring: Column) -> Column:
    """Drop points equal to their predecessor (repeated consecutive points are allowed)."""
    return F.filter(ring, lambda p, i: (i == 0) | (p != ring[i - 1]))


def _finite(p: Column) -> Column:
    return (
        ~F.isnan(p["x"])
        & ~F.isnan(p["y"])
        & (F.abs(p["x"]) != float("inf"))
        & (F.abs(p["y"]) != float("inf"))
    )


def _ring_ok(ring: Column) -> Column:
    d = _dedupe(ring)
    return (
        (F.size(d) >= 4)
        & (ring[0] == ring[F.size(ring) - 1])
        & F.forall(ring, _finite)
    )


def structurally_valid(shape: Column) -> Column:
    """Every ring closed, with at least four distinct consecutive points, all finite."""
    return shape.isNotNull() & F.forall(shape, lambda part: F.forall(part, _ring_ok))


def rings(shapes: DataFrame) -> DataFrame:
    """One row per ring: ``gid, part, ring, pts`` with repeated consecutive points removed."""
    parts = shapes.select("gid", F.posexplode("shape").alias("part", "rings"))
    return parts.select("gid", "part", F.posexplode("rings").alias("ring", "raw")).select(
        "gid", "part", "ring", _dedupe(F.col("raw")).alias("pts")
    )


def edges(ring_rows: DataFrame) -> DataFrame:
    """One row per edge: ``gid, part, ring, seq, m`` (edges in the ring) and its end points."""
    n = F.size("pts")
    pairs = F.arrays_zip(F.slice("pts", 1, n - 1).alias("a"), F.slice("pts", 2, n - 1).alias("b"))
    return (
        ring_rows.where(F.size("pts") >= 2)
        .select("gid", "part", "ring", (n - 1).alias("m"), F.posexplode(pairs).alias("seq", "e"))
        .select(
            "gid",
            "part",
            "ring",
            "seq",
            "m",
            F.col("e.a.x").alias("x1"),
            F.col("e.a.y").alias("y1"),
            F.col("e.b.x").alias("x2"),
            F.col("e.b.y").alias("y2"),
        )
    )


def vertices(ring_rows: DataFrame, first_only: bool = False) -> DataFrame:
    """Ring vertices without the closing repeat: ``gid, part, ring, vseq, x, y``."""
    if first_only:
        return ring_rows.where(F.size("pts") >= 1).select(
            "gid", "part", "ring", F.lit(0).alias("vseq"), F.col("pts")[0]["x"].alias("x"), F.col("pts")[0]["y"].alias("y")
        )
    body = F.slice("pts", 1, F.greatest(F.size("pts") - 1, F.lit(1)))
    return ring_rows.select("gid", "part", "ring", F.posexplode(body).alias("vseq", "p")).select(
        "gid", "part", "ring", "vseq", F.col("p.x").alias("x"), F.col("p.y").alias("y")
    )


# ---------------------------------------------------------------- bands of one shape


def _band_frame(edge_rows: DataFrame) -> DataFrame:
    """Per shape: y extent and band height for the banded point-in-polygon join."""
    return edge_rows.groupBy("gid").agg(
        F.least(F.min("y1"), F.min("y2")).alias("band_y0"),
        F.greatest(F.max("y1"), F.max("y2")).alias("band_y1"),
        F.count(F.lit(1)).alias("band_edges"),
    ).select(
        "gid",
        "band_y0",
        F.greatest(F.lit(1), F.ceil(F.col("band_edges") / EDGES_PER_BAND)).cast("int").alias("n_bands"),
        F.col("band_y1"),
    ).withColumn("band_h", (F.col("band_y1") - F.col("band_y0")) / F.col("n_bands"))


def _band_of(y: Column) -> Column:
    raw = F.when(F.col("band_h") > 0, F.floor((y - F.col("band_y0")) / F.col("band_h"))).otherwise(F.lit(0))
    return F.least(F.greatest(raw.cast("int"), F.lit(0)), F.col("n_bands") - 1)


def banded_edges(edge_rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Edges repeated once per band their y range overlaps, with ``b_lo`` their first band."""
    e = edge_rows.join(bands, "gid")
    lo = _band_of(F.least("y1", "y2"))
    hi = _band_of(F.greatest("y1", "y2"))
    return e.select(
        "*", lo.alias("b_lo"), F.explode(F.sequence(lo, hi)).alias("band")
    ).drop("band_y0", "band_y1", "n_bands", "band_h")


# ---------------------------------------------------------------- validity


def _prefixed(df: DataFrame, prefix: str, keep: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keep else f"{prefix}{c}") for c in df.columns])


# Edges per partition of the edge self-join: the amount of geometry work an
# explicitly spread step gives a task.
GEOMETRY_ROWS_PER_PARTITION = 5_000
# Partitions over which WKT texts are parsed (fewer when there are fewer cores).
PARSE_PARTITIONS = 64


def _work_partitions(df: DataFrame, rows: int, rows_per_partition: int = GEOMETRY_ROWS_PER_PARTITION) -> int:
    """Partitions for a compute-heavy geometry step: one per share of the work, at most two per core.

    Geometry inputs are small in bytes but costly per row, so the step is
    spread explicitly (adaptive execution would coalesce it into one task);
    the count follows the amount of work, not the shuffle setting.
    """
    # Two partitions per core at most, so a few very large shapes do not
    # leave the other cores idle.
    slots = 2 * df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(slots, -(-rows // rows_per_partition)))


def _tile_frame(edge_rows: DataFrame) -> DataFrame:
    """Per shape: origin and tile size for the tiled edge self-join.

    Tiles are about as large as a typical edge (the median extent), and never
    smaller than the shape's extent over the square root of its edge count.
    """
    dx = F.abs(F.col("x2") - F.col("x1"))
    dy = F.abs(F.col("y2") - F.col("y1"))
    stats = edge_rows.groupBy("gid").agg(
        F.least(F.min("x1"), F.min("x2")).alias("tile_x0"),
        F.least(F.min("y1"), F.min("y2")).alias("tile_y0"),
        F.greatest(F.max("x1"), F.max("x2")).alias("max_x"),
        F.greatest(F.max("y1"), F.max("y2")).alias("max_y"),
        F.percentile_approx(dx, 0.5).alias("med_dx"),
        F.percentile_approx(dy, 0.5).alias("med_dy"),
        F.count(F.lit(1)).alias("n_edges"),
    )
    root = F.sqrt(F.col("n_edges").cast("double"))
    width = F.col("max_x") - F.col("tile_x0")
    height = F.col("max_y") - F.col("tile_y0")
    tw = F.greatest(F.col("med_dx"), width / root)
    th = F.greatest(F.col("med_dy"), height / root)
    return stats.select(
        "gid",
        "tile_x0",
        "tile_y0",
        F.when(tw > 0, tw).otherwise(F.lit(1.0)).alias("tile_w"),
        F.when(th > 0, th).otherwise(F.lit(1.0)).alias("tile_h"),
    )


def tiled_edges(edge_rows: DataFrame, tiles: DataFrame) -> DataFrame:
    """Edges repeated once per tile their segment passes through (``tx, ty``).

    Each tile column the segment spans is explored for the y range of the
    segment inside that column, widened by a hair so that a contact exactly
    on a tile border is seen from both sides.
    """
    e = edge_rows.join(tiles, "gid")

    def col_of(x: Column) -> Column:
        return F.floor((x - F.col("tile_x0")) / F.col("tile_w")).cast("int")

    def row_of(y: Column) -> Column:
        return F.floor((y - F.col("tile_y0")) / F.col("tile_h")).cast("int")

    lo_x = F.least("x1", "x2")
    hi_x = F.greatest("x1", "x2")
    with_cols = e.select("*", F.explode(F.sequence(col_of(lo_x), col_of(hi_x))).alias("tx"))
    cx0 = F.greatest(lo_x, F.col("tile_x0") + F.col("tx") * F.col("tile_w"))
    cx1 = F.least(hi_x, F.col("tile_x0") + (F.col("tx") + 1) * F.col("tile_w"))
    slope = F.try_divide(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1"))
    ya = F.when(slope.isNull(), F.col("y1")).otherwise(F.col("y1") + slope * (cx0 - F.col("x1")))
    yb = F.when(slope.isNull(), F.col("y2")).otherwise(F.col("y1") + slope * (cx1 - F.col("x1")))
    pad = F.col("tile_h") * 1e-9
    ylo = F.greatest(F.least(ya, yb) - pad, F.least("y1", "y2"))
    yhi = F.least(F.greatest(ya, yb) + pad, F.greatest("y1", "y2"))
    return with_cols.select(
        "*", F.explode(F.sequence(row_of(ylo), F.greatest(row_of(ylo), row_of(yhi)))).alias("ty")
    ).drop("tile_x0", "tile_y0", "tile_w", "tile_h")


def _meeting_edges(edge_rows: DataFrame) -> DataFrame:
    """Pairs of edges of one shape that meet: both edges, whether a rule forbids it, and the point ``at``.

    Edge pairs are found through an equi-join on (shape, tile); a pair seen in
    several shared tiles gives the same verdict each time.
    """
    te = tiled_edges(edge_rows, _tile_frame(edge_rows))
    te = te.repartition(_work_partitions(te, edge_rows.count() * 4), "gid", "tx", "ty")
    a = _prefixed(te, "a_", ("gid", "tx", "ty"))
    b = _prefixed(te, "b_", ("gid", "tx", "ty"))
    ordered = F.struct("a_part", "a_ring", "a_seq") < F.struct("b_part", "b_ring", "b_seq")
    pairs = a.join(b, ["gid", "tx", "ty"]).where(
        ordered
        & (F.greatest(F.least("a_x1", "a_x2"), F.least("b_x1", "b_x2")) <= F.least(F.greatest("a_x1", "a_x2"), F.greatest("b_x1", "b_x2")))
        & (F.greatest(F.least("a_y1", "a_y2"), F.least("b_y1", "b_y2")) <= F.least(F.greatest("a_y1", "a_y2"), F.greatest("b_y1", "b_y2")))
    )
    pairs = with_orientations(pairs)
    s = Segments()
    same_ring = (F.col("a_part") == F.col("b_part")) & (F.col("a_ring") == F.col("b_ring"))
    follows = F.col("b_seq") == F.col("a_seq") + 1
    wraps = (F.col("a_seq") == 0) & (F.col("b_seq") == F.col("a_m") - 1)
    adjacent = same_ring & (follows | wraps)
    # Shared vertex s, and the far ends a and c of the two adjacent edges.
    sx = F.when(follows, F.col("a_x2")).otherwise(F.col("a_x1"))
    sy = F.when(follows, F.col("a_y2")).otherwise(F.col("a_y1"))
    ax = F.when(follows, F.col("a_x1")).otherwise(F.col("a_x2"))
    ay = F.when(follows, F.col("a_y1")).otherwise(F.col("a_y2"))
    cx = F.when(follows, F.col("b_x2")).otherwise(F.col("b_x1"))
    cy = F.when(follows, F.col("b_y2")).otherwise(F.col("b_y1"))
    spike = (orient(ax, ay, sx, sy, cx, cy) == 0) & ((ax - sx) * (cx - sx) + (ay - sy) * (cy - sy) > 0)
    crossing = s.proper_cross() | s.collinear_overlap()
    bad = F.when(adjacent, spike).when(same_ring, s.touch()).otherwise(crossing)
    met = pairs.select("*", bad.alias("bad"), s.contact_point().alias("at")).where(F.col("bad") | (~same_ring & s.touch()))
    ends = [f"{side}_{name}" for side in "ab" for name in ("part", "ring", "x1", "y1", "x2", "y2")]
    return met.select("gid", *ends, "bad", "at")


def _split_interiors(touching: DataFrame) -> DataFrame:
    """Shapes with a part that touching rings cut in two.

    Rings and the points where they touch are the nodes of a graph. The rings
    enclose a piece of the interior exactly if the graph has a cycle, that is
    more links than nodes less components.
    """
    from catchlens.operators.graph import connected_components

    same_part = touching.where("a_part = b_part")
    links = None
    for side in "ab":
        own = same_part.select(
            F.struct("gid", "a_part").alias("graph"),
            F.xxhash64(F.lit("ring"), f"{side}_ring").alias("src"),
            F.xxhash64(F.lit("point"), "at.x", "at.y").alias("dst"),
        )
        links = own if links is None else links.unionByName(own)
    links = links.distinct().checkpoint(eager=True)
    nodes = links.select("graph", F.explode(F.array("src", "dst")).alias("node")).distinct()
    forest = connected_components(nodes, links, "graph").groupBy("graph")
    forest = forest.agg((F.count(F.lit(1)) - F.count_distinct("label")).alias("links_of_a_forest"))
    sizes = links.groupBy("graph").agg(F.count(F.lit(1)).alias("n_links"))
    return sizes.join(forest, "graph").where("n_links > links_of_a_forest").select("graph.gid")


def _probes(edge_rows: DataFrame, touching: DataFrame) -> DataFrame:
    """A point on every piece between two contacts of a ring, and one on each ring: ``gid, part, ring, x, y``."""
    cuts = None
    for side in "ab":
        ends = [F.col(f"{side}_{name}").alias(name) for name in ("part", "ring", "x1", "y1", "x2", "y2")]
        own = touching.select("gid", *ends, "at")
        cuts = own if cuts is None else cuts.unionByName(own)
    along = lambda p: F.struct((F.abs(p["x"] - F.col("x1")) + F.abs(p["y"] - F.col("y1"))).alias("d"), p["x"].alias("x"), p["y"].alias("y"))
    end = lambda k: F.struct(F.col(f"x{k}").alias("x"), F.col(f"y{k}").alias("y"))
    pieces = cuts.groupBy("gid", "part", "ring", "x1", "y1", "x2", "y2").agg(F.collect_set("at").alias("cuts"))
    stops = F.array_sort(F.array_distinct(F.transform(F.concat("cuts", F.array(end(1), end(2))), along)))
    pieces = pieces.withColumn("stops", stops)
    middles = F.transform(
        F.sequence(F.lit(0), F.size("stops") - 2),
        lambda i: F.struct(
            ((F.col("stops")[i]["x"] + F.col("stops")[i + 1]["x"]) / 2).alias("x"),
            ((F.col("stops")[i]["y"] + F.col("stops")[i + 1]["y"]) / 2).alias("y"),
        ),
    )
    between = pieces.select("gid", "part", "ring", F.explode(middles).alias("p")).select("gid", "part", "ring", "p.x", "p.y")
    first = edge_rows.where("seq = 0").select("gid", "part", "ring", ((F.col("x1") + F.col("x2")) / 2).alias("x"), ((F.col("y1") + F.col("y2")) / 2).alias("y"))
    return between.unionByName(first).distinct()


def _containment_problems(edge_rows: DataFrame, touching: DataFrame, bands: DataFrame) -> DataFrame:
    """Shapes with a hole outside its shell, a hole in another one, or overlapping parts."""
    probe = ["gid", "part", "ring", "x", "y"]
    probes = _probes(edge_rows, touching).checkpoint(eager=True)
    v = probes.join(bands, "gid").select(*probe, _band_of(F.col("y")).alias("band"))
    e = banded_edges(edge_rows, bands).select(
        "gid", "band", F.col("part").alias("e_part"), F.col("ring").alias("e_ring"), "x1", "y1", "x2", "y2"
    )
    crosses = ray_crosses(F.col("x"), F.col("y"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    lies_on = on_segment(F.col("x"), F.col("y"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    per_ring = (
        v.join(e, ["gid", "band"])
        .where("part <> e_part OR ring <> e_ring")
        .groupBy(*probe, "e_part", "e_ring")
        .agg((F.count_if(crosses) % 2 == 1).alias("inside"), F.max(lies_on).alias("on"))
        .checkpoint(eager=True)
    )
    own_shell = per_ring.where("e_part = part AND e_ring = 0 AND (inside OR on)").select(*probe)
    hole_outside = probes.where("ring > 0").join(own_shell, probe, "left_anti")
    nested = per_ring.where("e_part = part AND ring > 0 AND e_ring > 0 AND inside AND NOT on")
    # Inside a part means inside its shell and none of its holes.
    in_part = per_ring.where("e_part <> part").groupBy(*probe, "e_part")
    in_part = in_part.agg((F.count_if("inside") % 2 == 1).alias("inside"), F.max("on").alias("on")).where("inside AND NOT on")
    return hole_outside.select("gid").unionByName(nested.select("gid")).unionByName(in_part.select("gid"))


def shape_table(df: DataFrame, id_col: str, wkt_col: str) -> DataFrame:
    """``gid, shape, structural`` for a table of WKT polygons, parsed once.

    Parsing runs interpreted array lambdas, and every later geometry step
    reads the shapes several times, so the parsed table (dimension-sized) is
    written to the session's reliable checkpoint folder and read back from
    there instead of being parsed again in each branch.
    """
    from catchlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    spread = df.repartition(min(PARSE_PARTITIONS, 2 * df.sparkSession.sparkContext.defaultParallelism))
    shaped = spread.select(F.col(id_col).alias("gid"), parse_wkt(F.col(wkt_col)).alias("shape"))
    shaped = shaped.withColumn("structural", structurally_valid(F.col("shape"))).persist()
    try:
        return shaped.checkpoint(eager=True)
    finally:
        shaped.unpersist()


def validity_of(shapes: DataFrame) -> DataFrame:
    """``gid, is_valid`` for a shape table made by :func:`shape_table`."""
    ring_rows = rings(shapes.where("structural").select("gid", "shape"))
    edge_rows = edges(ring_rows).checkpoint(eager=True)
    met = _meeting_edges(edge_rows).checkpoint(eager=True)
    problems = met.where("bad").select("gid")
    # Only shapes of several rings can have holes and parts in the wrong place.
    several = edge_rows.where("ring > 0 OR part > 0").select("gid").distinct().join(problems, "gid", "left_anti").checkpoint(eager=True)
    if not several.isEmpty():
        some_edges, touching = edge_rows.join(several, "gid", "left_semi"), met.join(several, "gid", "left_semi")
        problems = problems.unionByName(_containment_problems(some_edges, touching, _band_frame(some_edges)))
        problems = problems.unionByName(_split_interiors(touching))
    problems = problems.distinct().withColumn("problem", F.lit(True))
    return shapes.join(problems, "gid", "left").select(
        "gid", (F.col("structural") & F.col("problem").isNull()).alias("is_valid")
    )


def validity(df: DataFrame, id_col: str, wkt_col: str) -> DataFrame:
    """``id_col, is_valid`` for every row of a table of WKT polygons."""
    return validity_of(shape_table(df, id_col, wkt_col)).withColumnRenamed("gid", id_col)


# ---------------------------------------------------------------- intersection


def _tiles(shapes: DataFrame, tile: float) -> DataFrame:
    pts = F.flatten(F.flatten("shape"))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    boxed = shapes.select(
        "gid",
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    ).where(F.col("min_x").isNotNull())
    t = float(tile)
    boxed = boxed.select(
        "*",
        F.floor(F.col("min_x") / t).alias("tx0"),
        F.floor(F.col("max_x") / t).alias("tx1"),
        F.floor(F.col("min_y") / t).alias("ty0"),
        F.floor(F.col("max_y") / t).alias("ty1"),
    )
    return boxed.select(
        "*",
        F.explode(F.sequence("tx0", "tx1")).alias("tx"),
    ).select("*", F.explode(F.sequence("ty0", "ty1")).alias("ty"))


def candidate_pairs(left: DataFrame, right: DataFrame, tile: float = TILE_DEGREES) -> DataFrame:
    """``gid, rid`` pairs whose bounding boxes meet, found through a tile equi-join."""
    a = _prefixed(_tiles(left, tile), "a_", ("gid", "tx", "ty"))
    b = _prefixed(_tiles(right, tile), "b_", ("tx", "ty")).withColumnRenamed("b_gid", "rid")
    return (
        a.join(b, ["tx", "ty"])
        .where(
            (F.col("tx") == F.greatest("a_tx0", "b_tx0"))
            & (F.col("ty") == F.greatest("a_ty0", "b_ty0"))
            & (F.col("a_min_x") <= F.col("b_max_x"))
            & (F.col("b_min_x") <= F.col("a_max_x"))
            & (F.col("a_min_y") <= F.col("b_max_y"))
            & (F.col("b_min_y") <= F.col("a_max_y"))
        )
        .select("gid", "rid")
    )


def _inside_or_on(points: DataFrame, target_edges: DataFrame, pairs: DataFrame, point_side: str) -> DataFrame:
    """Pairs where some given point of one side lies inside or on the other side's shape."""
    other = "rid" if point_side == "gid" else "gid"
    p = points.withColumnRenamed("gid", point_side).join(pairs, point_side)
    e = target_edges.select(F.col("gid").alias(other), "x1", "y1", "x2", "y2")
    scored = p.join(e, other).select(
        "gid",
        "rid",
        "part",
        "ring",
        ray_crosses(F.col("x"), F.col("y"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).cast("int").alias("cross"),
        on_segment(F.col("x"), F.col("y"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).cast("int").alias("on"),
    )
    per_point = scored.groupBy("gid", "rid", "part", "ring").agg(
        F.sum("cross").alias("crossings"), F.max("on").alias("on")
    )
    return per_point.where((F.col("crossings") % 2 == 1) | (F.col("on") == 1)).select("gid", "rid")


def meeting_pairs(left: DataFrame, right: DataFrame, tile: float = TILE_DEGREES) -> DataFrame:
    """``gid, rid`` for every left shape and right shape sharing at least one point.

    Both inputs carry ``gid`` and ``shape``. Boundaries count: shapes that
    only touch at an edge or a corner meet. Two shapes meet when an edge of
    one touches an edge of the other, or, failing that, when a vertex of one
    lies inside the other (even-odd over all rings, so holes are outside).
    """
    pairs = candidate_pairs(left, right, tile)
    lr = rings(left)
    rr = rings(right)
    le = edges(lr)
    re_ = edges(rr)
    a = le.select("gid", *[F.col(c).alias(f"a_{c}") for c in ("x1", "y1", "x2", "y2")])
    b = re_.select(F.col("gid").alias("rid"), *[F.col(c).alias(f"b_{c}") for c in ("x1", "y1", "x2", "y2")])
    boxed = (
        a.join(pairs, "gid")
        .join(b, "rid")
        .where(
            (F.greatest(F.least("a_x1", "a_x2"), F.least("b_x1", "b_x2")) <= F.least(F.greatest("a_x1", "a_x2"), F.greatest("b_x1", "b_x2")))
            & (F.greatest(F.least("a_y1", "a_y2"), F.least("b_y1", "b_y2")) <= F.least(F.greatest("a_y1", "a_y2"), F.greatest("b_y1", "b_y2")))
        )
    )
    touching = with_orientations(boxed).where(Segments().touch()).select("gid", "rid")
    left_in_right = _inside_or_on(vertices(lr, first_only=True), re_, pairs, "gid")
    right_in_left = _inside_or_on(vertices(rr, first_only=True), le, pairs, "rid")
    return touching.unionByName(left_in_right).unionByName(right_in_left).distinct()


# ---------------------------------------------------------------- regions

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PT = rf"\s*{_NUM}\s+{_NUM}\s*"
_RING = rf"{_PT}(?:,{_PT})*"


def check_region(text: str) -> str:
    """Validate a drawn region (``"x y,x y,..."``, ``),(`` for holes, ``)),((`` for parts)."""
    if not isinstance(text, str) or not text.strip():
        raise ValueError(f"region must be non-empty text of 'x y' points, got {text!r}")
    for part in re.split(r"\)\s*\)\s*,\s*\(\s*\(", text):
        for ring in re.split(r"\)\s*,\s*\(", part):
            if not re.fullmatch(_RING, ring):
                raise ValueError(f"region ring is not a list of 'x y' number pairs: {ring!r}")
            pts = [tuple(float(v) for v in p.split()) for p in ring.split(",")]
            if len(pts) < 4 or pts[0] != pts[-1]:
                raise ValueError(f"region ring must be closed with at least four points: {ring!r}")
    return text


def _region_rings(text: str) -> list[list[tuple[float, float]]]:
    rings = []
    for part in re.split(r"\)\s*\)\s*,\s*\(\s*\(", check_region(text)):
        for ring in re.split(r"\)\s*,\s*\(", part):
            rings.append([tuple(float(v) for v in p.split()) for p in ring.split(",")])
    return rings


def _edge_literal(rings: list[list[tuple[float, float]]]) -> Column:
    edges = [
        F.struct(F.lit(a[0]).alias("x1"), F.lit(a[1]).alias("y1"), F.lit(b[0]).alias("x2"), F.lit(b[1]).alias("y2"))
        for ring in rings
        for a, b in zip(ring, ring[1:])
    ]
    return F.array(*edges)


def regions_met(shapes: DataFrame, regions: Sequence[str]) -> DataFrame:
    """``gid, region_id`` for each shape meeting each drawn region, in one pass over the shapes.

    Each region's edges are inlined as a literal array, so every shape is
    tested map-side with no join: first against the region's bounding box,
    then by edge contact, a shape vertex inside or on the region, or a region
    vertex inside the shape (even-odd over all rings, so holes are outside).
    """
    parsed = [_region_rings(t) for t in regions]
    pts = F.flatten(F.flatten("shape"))
    cells = shapes.select(
        "gid",
        shape_edges(F.col("shape")).alias("edges"),
        F.transform(F.filter(F.flatten("shape"), lambda r: F.size(r) >= 1), lambda r: r[0]).alias("firsts"),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("min_x"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("min_y"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("max_x"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("max_y"),
    )
    hits = []
    for k, rings in enumerate(parsed, start=1):
        xs = [p[0] for r in rings for p in r]
        ys = [p[1] for r in rings for p in r]
        region_edges = _edge_literal(rings)
        boxes_meet = (
            (F.col("min_x") <= max(xs)) & (F.col("max_x") >= min(xs)) & (F.col("min_y") <= max(ys)) & (F.col("max_y") >= min(ys))
        )
        touch = F.exists(
            "edges",
            lambda e: F.exists(
                region_edges,
                lambda f: segments_touch(e["x1"], e["y1"], e["x2"], e["y2"], f["x1"], f["y1"], f["x2"], f["y2"]),
            ),
        )
        shape_in_region = F.exists("firsts", lambda v: inside_or_on(v["x"], v["y"], region_edges))
        region_in_shape = F.lit(False)
        for ring in rings:
            region_in_shape = region_in_shape | inside_or_on(F.lit(ring[0][0]), F.lit(ring[0][1]), F.col("edges"))
        meets = F.when(boxes_meet, touch | shape_in_region | region_in_shape).otherwise(F.lit(False))
        hits.append(F.when(meets, F.lit(k)))
    met = cells.select("gid", F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("region_id"))
    return met


def cells_meeting_regions(cells: DataFrame, id_col: str, wkt_col: str, regions: Sequence[str]) -> DataFrame:
    """``id_col, region_id`` for each valid cell meeting each region."""
    shapes = shape_table(cells, id_col, wkt_col)
    # Few cells meet a region, so only those are checked for validity.
    hits = regions_met(shapes.select("gid", "shape"), regions).checkpoint(eager=True)
    met = shapes.join(hits.select("gid").distinct(), "gid", "left_semi")
    hits = hits.join(validity_of(met).where("is_valid").select("gid"), "gid", "left_semi")
    # The matches are dimension-sized; writing them to the checkpoint folder
    # keeps the geometry plan out of every fact query that filters on them.
    matched = hits.select(F.col("gid").alias(id_col), F.col("region_id"))
    return matched.checkpoint(eager=True)


def keep_rows_in_regions(rows: DataFrame, regions: Sequence[str], cell_col: str = "polygon") -> DataFrame:
    """Rows whose cell WKT is valid and meets any region, each row kept once."""
    cells = rows.select(cell_col).where(F.col(cell_col).isNotNull()).distinct()
    hits = cells_meeting_regions(cells, cell_col, cell_col, regions).select(cell_col).distinct()
    return rows.join(hits, cell_col, "left_semi")


def keep_facts_in_regions(records: DataFrame, areas: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Records (carrying ``id_area``) whose stored area geometry is valid and meets any region."""
    hits = cells_meeting_regions(areas, "id_area", "geom", regions).select("id_area").distinct()
    return records.join(hits, "id_area", "left_semi")


def region_filter(areas: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Stored areas whose geometry is valid and meets any region: ``id_area, polygon``."""
    hits = cells_meeting_regions(areas, "id_area", "geom", regions).select("id_area").distinct()
    return areas.join(hits, "id_area", "left_semi").select("id_area", F.col("geom").alias("polygon"))
