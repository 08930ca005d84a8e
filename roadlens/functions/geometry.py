"""Planar length of line geometries given as WKT text, and points along them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINESTRING = r"^\s*LINESTRING\s*(?:ZM|Z|M)?\s*\((.*)\)\s*$"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once per row, not again for every element that an inner function visits."""
    return F.get(F.transform(F.array(value), use), 0)


def linestring_length(wkt: Column) -> Column:
    """Length of a WKT LINESTRING in its own units (metres for projected systems).

    Only x and y count (a Z or M ordinate is ignored). Anything that is not a
    LINESTRING with at least two numeric points gives NULL.
    """
    body = F.regexp_extract(wkt, _LINESTRING, 1)
    points = F.transform(F.split(body, r"\s*,\s*"), lambda p: F.split(F.trim(p), r"\s+"))
    xy = F.transform(points, lambda p: F.struct(F.get(p, 0).try_cast("double").alias("x"),
                                                F.get(p, 1).try_cast("double").alias("y")))

    def measure(xy: Column) -> Column:
        n = F.size(xy)
        steps = F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.sqrt(F.pow(F.get(xy, i)["x"] - F.get(xy, i - 1)["x"], 2)
                             + F.pow(F.get(xy, i)["y"] - F.get(xy, i - 1)["y"], 2)))
        total = F.aggregate(steps, F.lit(0.0), lambda acc, s: acc + s)
        return F.when((n >= 2) & F.forall(xy, lambda p: p["x"].isNotNull() & p["y"].isNotNull()), total)

    return F.when(body != "", _once(xy, measure))


def line_segments(wkt: Column) -> Column:
    """The straight pieces of a WKT LINESTRING, with or without Z, for ``point_along``.

    An array of structs with a piece's first point (``x``, ``y``), the way to the next one
    (``dx``, ``dy``) and its ``length``. Anything else than a LINESTRING of two or more points with two
    or three numbers each gives NULL.
    """
    body = F.regexp_extract(wkt, r"^\s*LINESTRING\s*Z?\s*\(([^()]*)\)\s*$", 1)
    points = F.transform(F.split(body, ","), lambda p: F.transform(F.split(F.trim(p), r"\s+"), lambda v: v.try_cast("double")))

    def cut(points: Column) -> Column:
        # A bad number is null, which a comparison with infinity turns into an invalid point, like an infinite or missing one.
        valid = F.forall(points, lambda p: F.size(p).isin(2, 3) & F.coalesce(F.forall(p, lambda v: F.abs(v) < float("inf")), F.lit(False)))
        pieces = F.transform(F.sequence(F.lit(0), F.size(points) - 2), lambda k: F.struct(
            F.get(F.get(points, k), 0).alias("x"), F.get(F.get(points, k), 1).alias("y"),
            (F.get(F.get(points, k + 1), 0) - F.get(F.get(points, k), 0)).alias("dx"),
            (F.get(F.get(points, k + 1), 1) - F.get(F.get(points, k), 1)).alias("dy")))
        measured = F.transform(pieces, lambda piece: F.struct(piece["x"].alias("x"), piece["y"].alias("y"), piece["dx"].alias("dx"), piece["dy"].alias("dy"),
                                                              F.sqrt(piece["dx"] * piece["dx"] + piece["dy"] * piece["dy"]).alias("length")))
        return F.when(valid & (F.size(points) >= 2), measured)

    return _once(points, cut)


def point_along(pieces: Column, share: Column) -> Column:
    """Point (struct of ``x`` and ``y``) at a share, from 0 to 1, of the length of a line given by ``line_segments``."""
    whole = F.aggregate(pieces, F.lit(0.0), lambda done, piece: done + piece["length"])
    start = F.struct(F.lit(0.0).alias("done"), (share * whole).alias("way"), F.lit(None).cast("struct<x:double,y:double>").alias("point"))

    def walk(state: Column, piece: Column) -> Column:
        length, rest = piece["length"], state["way"] - state["done"]
        # Rounding may leave a remainder at the end of the line, so each piece is clipped to its end and later ones replace it.
        part = F.when(length > 0, F.least(rest / length, F.lit(1.0))).otherwise(0.0)
        here = F.struct((piece["x"] + part * piece["dx"]).alias("x"), (piece["y"] + part * piece["dy"]).alias("y"))
        return F.struct((state["done"] + length).alias("done"), state["way"].alias("way"),
                        F.when(state["point"].isNull() | (rest > 0), here).otherwise(state["point"]).alias("point"))

    return F.when(pieces.isNotNull(), F.aggregate(pieces, start, walk)["point"])
