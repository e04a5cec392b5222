"""Ring segments as rows: grid cells that a segment crosses, and how two segments meet.

A segment is a struct with ax, ay, bx and by.  A shape's grid follows from its own size and number of segments, so a cell
holds a few segments whatever the shape's size, and segments that meet always share a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_CELL = 64       # shapes of at most this many segments are one cell
PAD = 1e-9          # of a cell, against rounding at its edges


def _ring_segments(line: Column, **own: Column) -> Column:
    """The ring's segments with their number (seq) among the ring's n; the ring is closed first, repeated vertices go."""
    first, last = F.try_element_at(line, F.lit(1)), F.try_element_at(line, F.lit(-1))
    closed = F.when((first["x"] == last["x"]) & (first["y"] == last["y"]), line).otherwise(F.concat(line, F.slice(line, 1, 1)))
    pairs = F.arrays_zip(F.slice(closed, 1, F.greatest(F.size(closed) - 1, F.lit(0))).alias("a"),
                         F.slice(closed, 2, F.greatest(F.size(closed) - 1, F.lit(0))).alias("b"))
    real = F.filter(pairs, lambda s: (s["a"]["x"] != s["b"]["x"]) | (s["a"]["y"] != s["b"]["y"]))
    return F.transform(real, lambda s, k: F.struct(
        *[c.alias(name) for name, c in own.items()], k.alias("seq"), s["a"]["x"].alias("ax"), s["a"]["y"].alias("ay"),
        s["b"]["x"].alias("bx"), s["b"]["y"].alias("by")))


def ring_segments(shapes: DataFrame, key: str = "id", parts: Column | None = None) -> DataFrame:
    """One row for each ring segment of the polygon parts: key, part, ring, n (of the ring), uid and s (the segment).

    Also x0, y0 and cell, the origin and the size of the shape's grid; cell is null for small shapes, which need no grid.
    Coordinates must be finite.
    """
    parts = F.col("geometry.parts") if parts is None else parts
    nested = F.transform(parts, lambda p, i: F.when(p["dim"] == 2, F.transform(
        p["rings"], lambda r, j: _ring_segments(r, part=i, ring=j))))
    rings = F.filter(F.flatten(F.filter(nested, lambda p: p.isNotNull())), lambda r: F.size(r) > 0)
    sized = shapes.select(key, F.flatten(F.transform(rings, lambda r: F.transform(r, lambda s: F.struct(
        s["part"].alias("part"), s["ring"].alias("ring"), s["seq"].alias("seq"), F.size(r).alias("n"), s["ax"].alias("ax"),
        s["ay"].alias("ay"), s["bx"].alias("bx"), s["by"].alias("by"))))).alias("_all"))
    return with_grid(sized).select(key, "x0", "y0", "cell", F.posexplode("_all").alias("uid", "_s")).select(
        key, "x0", "y0", "cell", "uid", "_s.part", "_s.ring", "_s.n", "_s.seq",
        F.struct("_s.ax", "_s.ay", "_s.bx", "_s.by").alias("s"))


def with_grid(shapes: DataFrame) -> DataFrame:
    """Add x0, y0 and cell to rows that hold all segments of a shape in the array ``_all``."""
    every = F.col("_all")
    xs, ys = F.transform(every, lambda s: s["ax"]), F.transform(every, lambda s: s["ay"])
    length = F.aggregate(every, F.lit(0.0), lambda total, s: total + F.abs(s["bx"] - s["ax"]) + F.abs(s["by"] - s["ay"]))
    boxed = shapes.select("*", F.array_min(xs).alias("x0"), F.array_min(ys).alias("y0"),
                          F.greatest(F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys)).alias("_far"),
                          length.alias("_length"))
    fine = F.greatest(2 * F.col("_length") / F.greatest(F.size(every), F.lit(1)), F.col("_far") / (1 << 24))
    cell = F.when((F.size(every) > ONE_CELL) & (F.col("_far") > 0), fine)
    return boxed.withColumn("cell", cell).drop("_far", "_length")


def in_cells(segments: DataFrame, name: str) -> DataFrame:
    """One row for each grid cell that a segment runs through, with the cell's number as ``name``."""
    upward = "if(s.ax <= s.bx, s, named_struct('ax', s.bx, 'ay', s.by, 'bx', s.ax, 'by', s.ay))"
    # The segment's heights at both edges of a column of cells; an upright segment has its ends.
    at_edge = "_r.ay + _slope * ({}(_r.{}, x0 + _cx * cell) - _r.ax)"
    heights = f"if(_slope is null, array(_r.ay, _r.by), array({at_edge.format('greatest', 'ax')}, {at_edge.format('least', 'bx').replace('_cx', '(_cx + 1)')}))"
    return (segments.selectExpr("*", f"{upward} as _r").selectExpr("*", "try_divide(_r.by - _r.ay, _r.bx - _r.ax) as _slope")
            .selectExpr("*", f"explode(if(cell is null, array(0L), sequence(floor((_r.ax - x0) / cell - {PAD}), floor((_r.bx - x0) / cell + {PAD})))) as _cx")
            .selectExpr("*", f"{heights} as _h")
            .selectExpr("*", "explode(if(cell is null, array(0L), sequence("
                             f"floor((array_min(_h) - y0) / cell - {PAD}), floor((array_max(_h) - y0) / cell + {PAD})))) as _cy")
            .selectExpr("*", f"_cx * {1 << 32} + _cy as {name}").drop("_r", "_slope", "_cx", "_h", "_cy"))


def turn(s: str, x: str, y: str) -> str:
    """SQL text, 1, 0 or -1: the point lies left of segment ``s``, on its line, or right of it."""
    return f"signum(({s}.bx - {s}.ax) * ({y} - {s}.ay) - ({s}.by - {s}.ay) * ({x} - {s}.ax))"


def with_meeting(pairs: DataFrame, s: str, t: str) -> DataFrame:
    """Add crosses (at inner points of both segments), overlaps (a shared piece) and t_on_a, t_on_b, s_on_a, s_on_b: which ends of
    one segment lie on the other one (t_on_a: t passes through s's first end)."""
    turns = [(f"{i}_on_{e}", turn(i, f"{j}.{e}x", f"{j}.{e}y"),
              f"{j}.{e}x between least({i}.ax, {i}.bx) and greatest({i}.ax, {i}.bx) and {j}.{e}y between least({i}.ay, {i}.by) and greatest({i}.ay, {i}.by)")
             for i, j in ((t, s), (s, t)) for e in "ab"]
    names = ["t_on_a", "t_on_b", "s_on_a", "s_on_b"]
    # explode keeps the optimizer from writing these expressions out wherever they are used.
    turned = pairs.selectExpr("*", "explode(array(named_struct(" + ", ".join(f"'_{k}', {text}" for k, (_, text, _) in enumerate(turns)) + "))) as _turn")
    # Ends of t as seen along s, which reaches from 0 to its squared length.
    along = [f"({t}.{e}x - {s}.ax) * ({s}.bx - {s}.ax) + ({t}.{e}y - {s}.ay) * ({s}.by - {s}.ay)" for e in "ab"]
    length = f"({s}.bx - {s}.ax) * ({s}.bx - {s}.ax) + ({s}.by - {s}.ay) * ({s}.by - {s}.ay)"
    flat = " and ".join(f"_turn._{k} = 0" for k in range(4))
    return turned.filter("_turn._0 * _turn._1 < 1 and _turn._2 * _turn._3 < 1").selectExpr(
        "*", "_turn._0 * _turn._1 < 0 and _turn._2 * _turn._3 < 0 as crosses",
        *[f"_turn._{k} = 0 and {within} as {name}" for k, (name, (_, _, within)) in enumerate(zip(names, turns))],
        f"{flat} and greatest({along[0]}, {along[1]}) > 0 and least({along[0]}, {along[1]}) < {length} as overlaps").drop("_turn")


def meeting_pairs(segments: DataFrame, key: str = "id") -> DataFrame:
    """Pairs of segments of one shape that share a point: key, a and b (structs of uid, s and what else a segment has), and how they meet.

    A pair that shares several cells may come more than once.
    """
    carried = [c for c in segments.columns if c not in (key, "x0", "y0", "cell")]
    own = in_cells(segments, "_c").selectExpr(key, "_c", f"struct({', '.join(carried)}) as a")
    pairs = own.join(own.withColumnRenamed("a", "b"), [key, "_c"]).filter("a.uid < b.uid")
    near = pairs.filter(" and ".join(f"greatest({i}.s.a{x}, {i}.s.b{x}) >= least({j}.s.a{x}, {j}.s.b{x})" for i, j in ("ab", "ba") for x in "xy"))
    return (with_meeting(near.selectExpr(key, "a", "b", "a.s as s", "b.s as t"), "s", "t")
            .filter("crosses or overlaps or s_on_a or s_on_b or t_on_a or t_on_b").drop("s", "t"))


def split_segments(segments: DataFrame, points: DataFrame, key: str = "id") -> DataFrame:
    """The segments cut at ``points`` (key, uid, x, y); the pieces keep all other columns, uid too."""
    cut = points.distinct()
    touched, rest = cut.select(key, "uid").distinct(), [c for c in segments.columns if c != "s"]
    stops = (segments.join(cut, [key, "uid"]).select(*rest, "s", "x", "y").unionByName(
        segments.join(touched, [key, "uid"], "left_semi").selectExpr(*rest, "s", "inline(array(struct(s.ax as x, s.ay as y), struct(s.bx as x, s.by as y)))")))
    # Along a segment, points are in order of their distance from its first end.
    order = f"over (partition by {key}, uid order by abs(x - s.ax) + abs(y - s.ay), x, y)"
    pieces = (stops.selectExpr(*rest, "x", "y", f"lead(x) {order} as _x", f"lead(y) {order} as _y").filter("_x <> x or _y <> y")
              .selectExpr(*rest, "struct(x as ax, y as ay, _x as bx, _y as by) as s"))
    return segments.join(touched, [key, "uid"], "left_anti").select(*rest, "s").unionByName(pieces)


def touched_points(pairs: DataFrame, key: str = "id") -> DataFrame:
    """Ends of segments that lie on another segment of their shape: key, x, y, and both segments (a, b)."""
    marks = ", ".join(f"if({flag}, named_struct('x', {of}.s.{end}x, 'y', {of}.s.{end}y), null)"
                      for flag, of, end in (("t_on_a", "a", "a"), ("t_on_b", "a", "b"), ("s_on_a", "b", "a"), ("s_on_b", "b", "b")))
    return pairs.selectExpr(key, f"explode(filter(array({marks}), p -> p is not null)) as _p", "a", "b").selectExpr(key, "_p.x", "_p.y", "a", "b")


def segments_below(probes: DataFrame, segments: DataFrame, key: str = "id") -> DataFrame:
    """Every segment right below a probe (key, probe, x, y), that is, crossed on the way down: key, probe, part, ring.

    A segment spans its left end but not its right one, so upright segments and shared ends count right.
    """
    def column(x: str) -> str:
        return f"if(cell is null, 0L, floor(({x} - x0) / cell))"

    low, high = "least(s.ax, s.bx)", "greatest(s.ax, s.bx)"
    grid = segments.select(key, "x0", "cell").distinct()
    placed = probes.join(grid, key).selectExpr(*probes.columns, f"{column('x')} as _column")
    spread = segments.filter("s.ax <> s.bx").selectExpr(key, "part", "ring", "s", f"explode(sequence({column(low)}, {column(high)})) as _column")
    return (placed.join(spread, [key, "_column"]).filter(f"x >= {low} and x < {high} and {turn('s', 'x', 'y')} * signum(s.bx - s.ax) > 0")
            .drop("s", "_column"))
