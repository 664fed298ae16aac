"""Planar polygon geometry on `array<array<array<struct<lon, lat>>>>` columns.

A geometry is a list of parts; a part is a list of closed rings, the first
its outer boundary and the rest holes; edges are straight in (lon, lat).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ring_contains(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray cast: does the closed `ring` contain (px, py)?

    An edge counts when it straddles the horizontal line through the point
    (half-open in latitude, so a shared vertex counts once) and crosses it
    east of the point. Horizontal edges never straddle, and the crossing is
    only computed for straddling edges, so nothing divides by zero.
    """
    def step(acc, i):
        a = ring[i]
        b = ring[i + 1]
        straddles = (a["lat"] > py) != (b["lat"] > py)
        crossing_x = (b["lon"] - a["lon"]) * (py - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]
        crosses = F.when(straddles, px < crossing_x).otherwise(F.lit(False))
        return acc != crosses

    return F.aggregate(F.sequence(F.lit(0), F.size(ring) - 2), F.lit(False), step)


def geometry_contains(geom, px, py) -> Column:
    """Inside the outer ring of some part and inside none of that part's holes."""
    geom, px, py = _c(geom), _c(px), _c(py)
    return F.exists(geom, lambda part: ring_contains(part[0], px, py) & ~F.exists(
        F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))),
        lambda hole: ring_contains(hole, px, py)))


def geometry_meets_box(geom, west, south, east, north) -> Column:
    """Does the bounding box of some edge, outer or hole, touch the box? If not, the box is wholly inside or outside."""
    geom = _c(geom)

    def meets(ring):
        return F.exists(F.sequence(F.lit(0), F.size(ring) - 2), lambda i: (
            (F.greatest(ring[i]["lon"], ring[i + 1]["lon"]) >= west) & (F.least(ring[i]["lon"], ring[i + 1]["lon"]) <= east)
            & (F.greatest(ring[i]["lat"], ring[i + 1]["lat"]) >= south)
            & (F.least(ring[i]["lat"], ring[i + 1]["lat"]) <= north)))

    return F.exists(F.flatten(geom), meets)


def ring_area_moments(ring, ox, oy) -> Column:
    """struct(area, mx, my) of a closed ring by the shoelace sums, with absolute area.

    Coordinates are shifted to the origin (ox, oy) first, which keeps the
    cross products small and exact enough. mx, my are first moments
    (area x centroid) in the shifted frame, signed to match |area|.
    """
    ring, ox, oy = _c(ring), _c(ox), _c(oy)
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def step(acc, i):
        x0 = ring[i]["lon"] - ox
        y0 = ring[i]["lat"] - oy
        x1 = ring[i + 1]["lon"] - ox
        y1 = ring[i + 1]["lat"] - oy
        cross = x0 * y1 - x1 * y0
        return F.struct((acc["a"] + cross).alias("a"),
                        (acc["mx"] + (x0 + x1) * cross).alias("mx"),
                        (acc["my"] + (y0 + y1) * cross).alias("my"))

    sums = F.aggregate(F.sequence(F.lit(0), F.size(ring) - 2), zero, step)
    sign = F.when(sums["a"] < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.struct((sums["a"] * sign / 2).alias("area"),
                    (sums["mx"] * sign / 6).alias("mx"),
                    (sums["my"] * sign / 6).alias("my"))


def ring_is_open(ring) -> Column:
    """A ring is open when its last vertex differs from its first or it has under 4 vertices."""
    ring = _c(ring)
    first = ring[0]
    last = F.element_at(ring, -1)
    return (F.size(ring) < 4) | (first["lon"] != last["lon"]) | (first["lat"] != last["lat"])


def geometry_vertices(geom) -> Column:
    """All vertices of a geometry as one flat array."""
    return F.flatten(F.flatten(_c(geom)))
