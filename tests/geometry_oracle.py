"""Brute-force planar polygon checks in plain Python and numpy, used only to test the Spark jobs.

Every edge is compared with every other edge; fine for test-sized shapes.
"""

from __future__ import annotations

import re

import numpy as np

NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def parse(text):
    """WKT polygon/multipolygon to [parts][rings][(x, y)], [] for EMPTY, None if not parseable."""
    if text is None:
        return None
    t = re.sub(r"\s+", " ", text.strip())
    t = re.sub(r" ?([(),]) ?", r"\1", t).upper()
    if t in ("POLYGON EMPTY", "MULTIPOLYGON EMPTY"):
        return []
    if t.startswith("MULTIPOLYGON((("):
        if not t.endswith(")))"):
            return None
        parts = t[len("MULTIPOLYGON(((") : -3].split(")),((")
    elif t.startswith("POLYGON(("):
        if not t.endswith("))"):
            return None
        parts = [t[len("POLYGON((") : -2]]
    else:
        return None
    shape = []
    for p in parts:
        rings = []
        for r in p.split("),("):
            pts = []
            for pt in r.split(","):
                if not re.fullmatch(f"{NUM} {NUM}", pt):
                    return None
                x, y = pt.split(" ")
                pts.append((float(x), float(y)))
            rings.append(pts)
        shape.append(rings)
    return shape


def _dedupe(ring):
    out = [ring[0]]
    for p in ring[1:]:
        if p != out[-1]:
            out.append(p)
    return out


def _orient(a, b, c):
    return np.sign((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]))


def _edges(shape):
    rows = []
    for pi, part in enumerate(shape):
        for ri, ring in enumerate(part):
            d = _dedupe(ring)
            m = len(d) - 1
            for k in range(m):
                rows.append((pi, ri, k, m, d[k][0], d[k][1], d[k + 1][0], d[k + 1][1]))
    return np.array(rows, dtype=float).reshape(-1, 8)


def _seg_tests(e, others):
    """Vectorised proper-cross, touch and collinear-overlap of edge e against edges ``others``."""
    p1 = (e[4], e[5])
    p2 = (e[6], e[7])
    q1 = (others[:, 4], others[:, 5])
    q2 = (others[:, 6], others[:, 7])
    o1 = _orient(p1, p2, q1)
    o2 = _orient(p1, p2, q2)
    o3 = _orient(q1, q2, p1)
    o4 = _orient(q1, q2, p2)

    def inbox(a, b, p):
        return (
            (p[0] >= np.minimum(a[0], b[0]))
            & (p[0] <= np.maximum(a[0], b[0]))
            & (p[1] >= np.minimum(a[1], b[1]))
            & (p[1] <= np.maximum(a[1], b[1]))
        )

    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    touch = proper | ((o1 == 0) & inbox(p1, p2, q1)) | ((o2 == 0) & inbox(p1, p2, q2)) | (
        (o3 == 0) & inbox(q1, q2, p1)
    ) | ((o4 == 0) & inbox(q1, q2, p2))
    use_x = abs(p2[0] - p1[0]) >= abs(p2[1] - p1[1])
    if use_x:
        pa, pb = min(p1[0], p2[0]), max(p1[0], p2[0])
        qa, qb = np.minimum(q1[0], q2[0]), np.maximum(q1[0], q2[0])
    else:
        pa, pb = min(p1[1], p2[1]), max(p1[1], p2[1])
        qa, qb = np.minimum(q1[1], q2[1]), np.maximum(q1[1], q2[1])
    overlap = (o1 == 0) & (o2 == 0) & (np.minimum(pb, qb) > np.maximum(pa, qa))
    return proper, touch, overlap


def locate(pt, rings):
    """'on', 'in' or 'out' for a point against rings under the even-odd rule."""
    x, y = pt
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0 and min(x1, x2) <= x <= max(x1, x2) and min(
                y1, y2
            ) <= y <= max(y1, y2):
                return "on"
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                crossings += 1
    return "in" if crossings % 2 else "out"


def is_valid(text) -> bool:
    shape = parse(text)
    if shape is None:
        return False
    for part in shape:
        for ring in part:
            d = _dedupe(ring)
            if len(d) < 4 or ring[0] != ring[-1] or not all(np.isfinite(c) for p in ring for c in p):
                return False
    e = _edges(shape)
    for i in range(len(e)):
        others = e[i + 1 :]
        if len(others) == 0:
            continue
        proper, touch, overlap = _seg_tests(e[i], others)
        for j in np.nonzero(touch | overlap)[0]:
            a, b = e[i], others[j]
            same_part = a[0] == b[0]
            same_ring = same_part and a[1] == b[1]
            if same_ring:
                m = a[3]
                follows = b[2] == a[2] + 1
                wraps = a[2] == 0 and b[2] == m - 1
                if follows or wraps:
                    s = (a[6], a[7]) if follows else (a[4], a[5])
                    p = (a[4], a[5]) if follows else (a[6], a[7])
                    c = (b[6], b[7]) if follows else (b[4], b[5])
                    spike = _orient(p, s, c) == 0 and (p[0] - s[0]) * (c[0] - s[0]) + (p[1] - s[1]) * (c[1] - s[1]) > 0
                    if spike:
                        return False
                else:
                    return False
            elif proper[j] or overlap[j]:
                return False
    return sum(map(len, shape)) < 2 or _sound_surface(shape)


def _sound_surface(shape, n=160) -> bool:
    """Decided on a fine grid of points: none is in two parts, or in a hole but not its shell, and each part hangs together."""
    points = np.array([p for part in shape for ring in part for p in ring])
    low, high = points.min(axis=0), points.max(axis=0)
    at = lambda k: low[k] + (high[k] - low[k]) * (np.arange(n) + 0.5137) / n
    x, y = np.meshgrid(at(0), at(1))

    def covered(ring):
        inside = np.zeros(x.shape, dtype=bool)
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if y1 != y2:
                inside ^= ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
        return inside

    def walls(rings, across):
        """Between which neighbours on a grid line some edge passes, however thin the hole behind it."""
        closed = np.zeros((n, n), dtype=bool)
        line, along = at(1 - across), at(across)
        for ring in rings:
            for p, q in zip(ring, ring[1:]):
                on = np.nonzero((p[1 - across] > line) != (q[1 - across] > line))[0]
                if len(on):
                    place = p[across] + (line[on] - p[1 - across]) * (q[across] - p[across]) / (q[1 - across] - p[1 - across])
                    k = np.searchsorted(along, place) - 1
                    closed[on[k >= 0], k[k >= 0]] = True
        return closed

    taken = np.zeros(x.shape, dtype=bool)
    for shell, *holes in shape:
        surface = covered(shell)
        for hole in map(covered, holes):
            if (hole & ~surface).any():
                return False
            surface &= ~hole
        if (surface & taken).any():
            return False
        taken |= surface
        if not holes:
            continue
        beside, above = walls([shell, *holes], 0), walls([shell, *holes], 1)
        left = set(zip(*np.nonzero(surface)))
        reached = [left.pop()] if left else []
        while reached:
            i, j = reached.pop()
            near = {(i, j + 1)} if not beside[i, j] else set()
            near |= {(i, j - 1)} if j and not beside[i, j - 1] else set()
            near |= {(i + 1, j)} if not above[j, i] else set()
            near |= {(i - 1, j)} if i and not above[j, i - 1] else set()
            near &= left
            left -= near
            reached += near
        if left:
            return False
    return True


def meets(a_text, b_text) -> bool:
    """The two shapes share at least one point (boundaries included)."""
    a, b = parse(a_text), parse(b_text)
    if not a or not b:
        return False
    ea, eb = _edges(a), _edges(b)
    for i in range(len(ea)):
        _, touch, _ = _seg_tests(ea[i], eb)
        if touch.any():
            return True
    a_rings = [r for p in a for r in p]
    b_rings = [r for p in b for r in p]
    if any(locate(r[0], b_rings) != "out" for r in a_rings):
        return True
    return any(locate(r[0], a_rings) != "out" for r in b_rings)
