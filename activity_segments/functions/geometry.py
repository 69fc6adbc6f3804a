"""Planar point-in-polygon by even-odd ray casting.

A boundary is an ordered ARRAY<STRUCT<lng, lat>>; only consecutive listed
vertices form edges, so a ring must repeat its first vertex to be closed. An
edge (i, j) is crossed by the ray from the point when exactly one of its ends
has ``lat <= y`` and ``x < (j.lng - i.lng) * (y - i.lat) / (j.lat - i.lat) + i.lng``.
The point is inside when the number of crossed edges is odd; on a rectangle
the west and south edges count as inside and the east and north as outside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_point(boundary: str, lng: str, lat: str) -> Column:
    """True when the point (``lng``, ``lat``) lies inside ``boundary``.

    Arguments are column names. Fewer than two vertices give false. The
    division is guarded, though an edge with equal latitudes never reaches it.
    """
    b = boundary
    crossed = (
        f"(({b}[i].lat <= {lat}) <> ({b}[i + 1].lat <= {lat})) AND "
        f"({lng} < try_divide(({b}[i + 1].lng - {b}[i].lng) * ({lat} - {b}[i].lat), {b}[i + 1].lat - {b}[i].lat)"
        f" + {b}[i].lng)"
    )
    crossings = f"size(filter(sequence(0, size({b}) - 2), i -> {crossed}))"
    return F.expr(f"CASE WHEN size({b}) >= 2 THEN {crossings} % 2 = 1 ELSE false END")


def boundary_box(boundary: str) -> list[Column]:
    """Smallest and largest longitude and latitude of the vertices: min_lng, max_lng, min_lat, max_lat."""
    return [
        F.expr(f"array_min(transform({boundary}, p -> p.lng))").alias("min_lng"),
        F.expr(f"array_max(transform({boundary}, p -> p.lng))").alias("max_lng"),
        F.expr(f"array_min(transform({boundary}, p -> p.lat))").alias("min_lat"),
        F.expr(f"array_max(transform({boundary}, p -> p.lat))").alias("max_lat"),
    ]
