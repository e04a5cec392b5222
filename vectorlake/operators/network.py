"""Street networks: clipping to regions, trip sampling, shortest routes and
route features, all as DataFrame jobs over node and edge tables.

Connected components use the large-star / small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014), which settle in
a logarithmic number of rounds.  Shortest paths are searched for all trip
origins at once in cells of neighbouring nodes: a round searches every cell
that was newly reached and hands on what leaves it, so the number of rounds
grows with the cells on a path and not with its nodes.  Loops cut their lineage with reliable checkpoints and raise at a
round limit instead of returning a partial answer.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake import catalog
from vectorlake.functions import crs
from vectorlake.functions import geometry as geo
from vectorlake.functions.draws import unit_draw
from vectorlake.functions.segments import ring_segments
from vectorlake.operators.spatial_join import REGION_CELL, cells_of_box, region_table
from vectorlake.plans.store import with_sequence
from vectorlake.session import checkpoint_counting, checkpoint_dir, spark_job

TRIPS_PER_REGION = 100
SEED = 42
VEHICLES = ("car", "truck", "bike")
METRES_PER_MILE = 1609.34
MAX_ROUNDS = 100000
BORDER_SHARE = 2.0**-22  # of a region's extent; dissolving moves borders by less
CELL_NODES = 2000  # so many nodes are searched in one go
START = "2026-01-01 00:00:00"


def _cell_at(cell: float) -> F.Column:
    return F.struct(F.floor(F.col("x") / cell).cast("long").alias("cx"), F.floor(F.col("y") / cell).cast("long").alias("cy"))


def _inside_outlines(nodes: DataFrame, boundaries: DataFrame, cell: float) -> DataFrame:
    """(region, node_id) of nodes strictly inside the dissolved regions."""
    regions = region_table(boundaries, cell)
    inside = geo.point_in_area(F.col("x"), F.col("y"), F.col("rsegs"))
    return nodes.withColumn("cell", _cell_at(cell)).join(regions, "cell").where(inside).select("region", "node_id")


def _piece_sides(boundaries: DataFrame) -> DataFrame:
    """region, piece (a polygon of its boundary), s (a segment) and width: so near to a segment, a place may be on the border."""
    shapes = boundaries.select(F.struct("region", F.monotonically_increasing_id().alias("row")).alias("_key"),
                               crs.to_lonlat(F.col("geometry"), F.col("srid")).alias("geometry"))
    sides = ring_segments(shapes, "_key").selectExpr("_key.region", "struct(_key.row, part) as piece", "s").checkpoint()
    widths = sides.groupBy("region").agg(F.expr(
        f"greatest(max(s.ax) - min(s.ax), max(s.ay) - min(s.ay)) * {BORDER_SHARE}D + max(abs(s.ax) + abs(s.ay)) * 1e-14D").alias("width"))
    return sides.join(widths, "region")


def nodes_inside(nodes: DataFrame, boundaries: DataFrame, cell: float = REGION_CELL) -> DataFrame:
    """(region, node_id) for street nodes strictly inside a dissolved region.

    A node inside one of a region's pieces is inside the region.  Regions are dissolved only for nodes on the border of a
    piece, which may run through the region.
    """
    checkpoint_dir(nodes.sparkSession)
    places = nodes.where(geo.is_finite(F.col("x")) & geo.is_finite(F.col("y"))).select("node_id", "x", "y").distinct()
    sides = _piece_sides(boundaries)
    pieces = sides.groupBy("region", "piece").agg(F.expr("min(least(s.ax, s.bx) - width)").alias("x0"), F.expr("min(least(s.ay, s.by) - width)").alias("y0"),
                                                  F.expr("max(greatest(s.ax, s.bx) + width)").alias("x1"), F.expr("max(greatest(s.ay, s.by) + width)").alias("y1"))
    pieces = pieces.select("region", "piece", F.explode(cells_of_box(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"), cell)).alias("cell"))
    rows = sides.selectExpr("piece", "s", "width", f"explode(sequence(cast(floor((least(s.ay, s.by) - width) / {cell}D) as long), "
                            f"cast(floor((greatest(s.ay, s.by) + width) / {cell}D) as long))) as row")
    met = places.withColumn("cell", _cell_at(cell)).join(pieces, "cell").withColumn("row", F.col("cell.cy")).join(rows, ["piece", "row"])
    crossed = "(s.ay > y) != (s.by > y) and x - s.ax < try_divide((s.bx - s.ax) * (y - s.ay), s.by - s.ay)"
    close = ("abs((s.bx - s.ax) * (y - s.ay) - (s.by - s.ay) * (x - s.ax)) <= width * hypot(s.bx - s.ax, s.by - s.ay)"
             " and x between least(s.ax, s.bx) - width and greatest(s.ax, s.bx) + width"
             " and y between least(s.ay, s.by) - width and greatest(s.ay, s.by) + width")
    by_piece = met.groupBy("node_id", "x", "y", "region", "piece").agg(
        F.expr(f"count_if({crossed}) % 2 = 1").alias("within"), F.expr(f"count_if({close}) > 0").alias("close"))
    judged, unclear = checkpoint_counting(by_piece.groupBy("node_id", "x", "y", "region").agg(
        F.expr("bool_or(within and not close)").alias("inside"), F.bool_or("close").alias("close")), F.col("close") & ~F.col("inside"))
    inside = judged.where("inside").select("region", "node_id")
    if unclear:
        on_border = judged.where("close and not inside").select("node_id", "x", "y", F.col("region").alias("of"))
        regions = boundaries.join(on_border.select(F.col("of").alias("region")).distinct(), "region", "left_semi")
        inside = inside.union(_inside_outlines(on_border, regions, cell).distinct())
    return inside.distinct()


def _stars(batches):
    """What the edges (g, a, b) of a partition join, as edges from each smallest node."""
    batches = list(batches)
    for g, own in pd.concat(batches).groupby("g") if batches else ():
        nodes, ends = np.unique(own[["a", "b"]].to_numpy().T, return_inverse=True)
        a, b = ends.reshape(2, -1)
        low = np.arange(len(nodes))
        while (low[a] != low[b]).any():
            np.minimum.at(low, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
            while (low != low[low]).any():
                low = low[low]
        rest = low != np.arange(len(nodes))
        yield pd.DataFrame({"g": g, "a": nodes[low[rest]], "b": nodes[rest]})


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(g, node, comp) for undirected edges (g, a, b): comp is the smallest node
    of the node's weakly connected component within group g."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    nodes = edges.select("g", F.col("a").alias("node")).union(edges.select("g", F.col("b").alias("node"))).distinct()
    # Neighbours often have numbers near each other: joining them within partitions first leaves few rounds.
    pairs = edges.where(F.col("a") != F.col("b")).select("g", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    e, n_edges = checkpoint_counting(pairs.repartitionByRange("g", "a").mapInPandas(_stars, pairs.schema).distinct(), F.lit(True))
    for _ in range(max_rounds):
        both = e.select("g", F.col("a").alias("u"), F.col("b").alias("v")).union(
            e.select("g", F.col("b").alias("u"), F.col("a").alias("v")))
        # Large star: connect every larger neighbour to the smallest node around u.
        m = both.groupBy("g", "u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(m, ["g", "u"]).where(F.col("v") > F.col("u")).select(
            "g", F.col("v").alias("a"), F.col("m").alias("b"))
        large = large.where(F.col("a") != F.col("b")).select(
            "g", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        # Small star: connect u and its smaller neighbours to the smallest of them.
        down = large.select("g", F.col("b").alias("u"), F.col("a").alias("v"))
        m2 = down.groupBy("g", "u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        small = down.join(m2, ["g", "u"]).select("g", F.col("v").alias("a"), F.col("m").alias("b")).union(
            m2.select("g", F.col("u").alias("a"), F.col("m").alias("b")))
        small, n_small = checkpoint_counting(small.where(F.col("a") != F.col("b")).select(
            "g", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), F.lit(True))
        # Both are sets: equal sizes and no new edge means nothing changed.
        changed = n_small != n_edges or not small.join(e, ["g", "a", "b"], "left_anti").isEmpty()
        e, n_edges = small, n_small
        if not changed:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    links = e.select("g", F.col("b").alias("node"), F.col("a").alias("lo")).union(
        e.select("g", F.col("a").alias("node"), F.col("b").alias("lo")))
    mins = links.groupBy("g", "node").agg(F.min("lo").alias("lo"))
    return nodes.join(mins, ["g", "node"], "left").select(
        "g", "node", F.least(F.col("node"), F.coalesce(F.col("lo"), F.col("node"))).alias("comp"))


def clip_network(nodes: DataFrame, edges: DataFrame, boundaries: DataFrame) -> DataFrame:
    """(region, u, v, key, length): edges with an end inside the region and both
    ends known, restricted to the largest weakly connected component."""
    known = nodes.select("node_id").distinct()
    e = catalog.distinct_rows(edges, ["u", "v", "key"]).select("u", "v", "key", "length")
    e = e.join(known.withColumnRenamed("node_id", "u"), "u", "left_semi") \
        .join(known.withColumnRenamed("node_id", "v"), "v", "left_semi")
    inside = nodes_inside(nodes, boundaries)
    by_u = e.join(inside.withColumnRenamed("node_id", "u"), "u")
    by_v = e.join(inside.withColumnRenamed("node_id", "v"), "v")
    cand = by_u.unionByName(by_v).distinct().checkpoint(eager=True)
    comps = connected_components(cand.select(F.col("region").alias("g"), F.col("u").alias("a"),
                                             F.col("v").alias("b")))
    sizes = comps.groupBy("g", "comp").agg(F.count("*").alias("n"))
    best = sizes.groupBy("g").agg(F.max_by("comp", F.struct(F.col("n"), -F.col("comp"))).alias("comp"))
    keep = comps.join(best, ["g", "comp"]).select(F.col("g").alias("region"), F.col("node").alias("u"))
    return cand.join(keep, ["region", "u"], "left_semi").select("region", "u", "v", "key", "length")


def numbered_nodes(clipped: DataFrame) -> DataFrame:
    """(region, idx, node_id, n): the clipped graph's nodes numbered 0..n-1 by node_id."""
    ends = clipped.select("region", F.col("u").alias("node_id")).union(
        clipped.select("region", F.col("v").alias("node_id"))).distinct()
    seq = with_sequence(ends, ["region", "node_id"], 0, "gidx")
    firsts = seq.groupBy("region").agg(F.min("gidx").alias("start"), F.count("*").alias("n"))
    return seq.join(firsts, "region").select("region", (F.col("gidx") - F.col("start")).alias("idx"),
                                             "node_id", "n")


def sample_trips(clipped: DataFrame, trips: int = TRIPS_PER_REGION, seed: int = SEED) -> DataFrame:
    """Repeatable trips between different nodes of each clipped network."""
    numbered = numbered_nodes(clipped)
    sizes = numbered.select("region", "n").distinct().where(F.col("n") >= 2)
    t = sizes.select("region", "n", F.explode(F.sequence(F.lit(0), F.lit(trips - 1))).alias("trip_id"))
    u = [unit_draw(seed, F.col("region"), F.col("trip_id"), k) for k in range(5)]
    o = F.floor(u[0] * F.col("n")).cast("long")
    d0 = F.floor(u[1] * (F.col("n") - 1)).cast("long")
    drawn = t.select("region", "trip_id", o.alias("o"), F.when(d0 >= o, d0 + 1).otherwise(d0).alias("d"),
                     (20 + 20 * u[2]).alias("speed_mph"),
                     F.element_at(F.array(*[F.lit(v) for v in VEHICLES]), F.floor(3 * u[3]).cast("int") + 1)
                     .alias("vehicle_type"),
                     (F.to_timestamp(F.lit(START)) + F.make_dt_interval(
                         mins=F.floor(1440 * u[4]).cast("int"))).alias("start_time"))
    idx = numbered.select("region", "idx", "node_id")
    return (drawn.join(idx.withColumnRenamed("idx", "o").withColumnRenamed("node_id", "origin"), ["region", "o"])
            .join(idx.withColumnRenamed("idx", "d").withColumnRenamed("node_id", "destination"), ["region", "d"])
            .select("region", F.col("trip_id").cast("int").alias("trip_id"), "origin", "destination",
                    "speed_mph", "vehicle_type", "start_time"))


def street_cells(nodes: DataFrame, cell_nodes: int = CELL_NODES) -> DataFrame:
    """(node, cell) for distinct ``nodes`` (node, x, y): cells of equally many nodes that lie near each other."""
    strip = cell_nodes * max(1, round(math.sqrt(nodes.count() / cell_nodes)))
    strips = with_sequence(nodes, ["x", "y", "node"], 0, "place").withColumn("strip", F.floor(F.col("place") / strip))
    return with_sequence(strips.select("strip", "y", "node"), ["strip", "y", "node"], 0, "place").select(
        "node", F.floor(F.col("place") / cell_nodes).alias("cell"))


def _search(streets: dict, entries) -> dict:
    """{node: (dist, legs, node before)} from ``entries`` (dist, legs, node) along ``streets`` {u: [(v, w)]}; an entry has itself before."""
    heap = [(dist, legs, node, node) for dist, legs, node in entries]
    heapq.heapify(heap)
    found: dict = {}
    while heap:
        dist, legs, node, before = heapq.heappop(heap)
        if node not in found:
            found[node] = dist, legs, before
            for v, w in streets.get(node, ()):
                if v not in found:
                    heapq.heappush(heap, (dist + w, legs, v, node))
    return found


def _streets(edges: pd.DataFrame) -> tuple[dict, dict]:
    """A cell's edges by start node: those that stay (v, w) and those that leave (v, w, next cell)."""
    inner, leaving = defaultdict(list), defaultdict(list)
    for u, v, w, cell, v_cell in edges[["u", "v", "w", "cell", "v_cell"]].itertuples(index=False):
        if cell == v_cell:
            inner[u].append((v, w))
        else:
            leaving[u].append((v, w, v_cell))
    return inner, leaving


STREET_COLUMNS = ["region", "cell", "u", "v", "v_cell", "w"]
ENTRY_DDL = "region string, cell bigint, origin bigint, node bigint, dist double, legs int, via bigint"


def _leave_cell(key, entries: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """The nodes of other cells that are reached from a cell's entries."""
    rows = []
    inner, leaving = _streets(edges) if len(entries) else ({}, {})
    for origin, own in entries.groupby("origin"):
        best: dict = {}
        found = _search(inner, own[["dist", "legs", "node"]].itertuples(index=False, name=None))
        for u in found.keys() & leaving.keys():
            for v, w, cell in leaving[u]:
                best[v] = min(best.get(v, (math.inf,)), (found[u][0] + w, found[u][1] + 1, u, cell))
        rows += [(key[0], cell, origin, v, dist, legs, u) for v, (dist, legs, u, cell) in best.items()]
    return pd.DataFrame(rows, columns=[c.split(" ")[0] for c in ENTRY_DDL.split(", ")])


def cell_entries(streets: DataFrame, origins: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """How each (region, origin) enters cells: node, least distance, cells entered before (legs) and the node before (via).

    ``streets`` has region, cell, u, v, v_cell and w, which is not negative; ``origins`` has region, cell and origin.  An
    origin enters its own cell via itself.  Of equal distances the one with fewer legs counts, so ways back never go in circles.
    """
    keys = ["region", "cell", "origin", "node"]
    entries = origins.select("region", "cell", "origin", F.col("origin").alias("node"), F.lit(0.0).alias("dist"), F.lit(0).alias("legs"),
                             F.col("origin").alias("via"), F.lit(True).alias("fresh")).checkpoint(eager=True)
    for _ in range(max_rounds):
        reached = (entries.where("fresh").groupBy("region", "cell").cogroup(streets.groupBy("region", "cell"))
                   .applyInPandas(_leave_cell, ENTRY_DDL))
        both = entries.withColumn("fresh", F.lit(False)).unionByName(reached.withColumn("fresh", F.lit(True)))
        best = both.groupBy(*keys).agg(F.min(F.struct("dist", "legs", "fresh", "via")).alias("b")).select(*keys, "b.*")
        entries, fresh = checkpoint_counting(best, F.col("fresh"))
        if fresh == 0:
            return entries.drop("fresh")
    raise RuntimeError(f"shortest paths did not settle within {max_rounds} rounds")


LEG_DDL = "region string, trip_id int, origin bigint, node bigint, legs int, dist double, nodes array<bigint>"


def _last_leg(key, walks: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """For walks that end at ``goal`` in a cell: their way through the cell, and the node before it."""
    rows = []
    inner = _streets(edges)[0] if len(walks) else {}
    for trip_id, own in walks.groupby("trip_id"):
        found = _search(inner, own[["dist", "legs", "node"]].itertuples(index=False, name=None))
        node = own["goal"].iloc[0]
        if node in found:
            dist, legs, before = found[node]
            way = [node]
            while before != node:
                node, before = before, found[before][2]
                way.append(node)
            via = own["via"][own["node"] == node].iloc[0]
            rows.append((key[0], trip_id, own["origin"].iloc[0], via, legs, dist, way[::-1]))
    return pd.DataFrame(rows, columns=[c.split(" ")[0] for c in LEG_DDL.split(", ")])


def trace_paths(trips: DataFrame, entries: DataFrame, streets: DataFrame, cells: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(region, trip_id, dist, path) of every trip (region, trip_id, origin, destination) that can be made, traced back cell by cell."""
    walks = trips.select("region", "trip_id", "origin", F.col("destination").alias("goal"))
    legs = None
    for _ in range(max_rounds):
        placed = walks.join(cells.withColumnRenamed("node", "goal"), "goal").join(entries, ["region", "cell", "origin"])
        last, open_walks = checkpoint_counting(
            placed.groupBy("region", "cell").cogroup(streets.groupBy("region", "cell")).applyInPandas(_last_leg, LEG_DDL), F.col("legs") > 0)
        legs = last if legs is None else legs.unionByName(last)
        if open_walks == 0:
            return legs.groupBy("region", "trip_id").agg(F.max_by("dist", "legs").alias("dist"), F.flatten(F.transform(
                F.array_sort(F.collect_list(F.struct("legs", "nodes"))), lambda leg: leg["nodes"])).alias("path"))
        walks = last.where("legs > 0").select("region", "trip_id", "origin", F.col("node").alias("goal"))
    raise RuntimeError(f"paths did not close within {max_rounds} rounds")


def routing_graph(clipped: DataFrame) -> DataFrame:
    """Directed edges weighted by the shortest non-null parallel edge."""
    return clipped.where(F.col("length").isNotNull()).groupBy("region", "u", "v").agg(F.min("length").alias("w"))


def shortest_routes(clipped: DataFrame, trips: DataFrame, nodes: DataFrame | None = None, cell_nodes: int = CELL_NODES) -> DataFrame:
    """The shortest path of every trip that can be made.  With the places of ``nodes`` (node_id, x, y) the search needs fewer rounds."""
    checkpoint_dir(clipped.sparkSession)
    ends = clipped.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    if nodes is None:
        places = ends.select("node", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    else:
        places = ends.join(nodes.select(F.col("node_id").alias("node"), "x", "y").dropDuplicates(["node"]), "node", "left")
    cells = street_cells(places, cell_nodes).checkpoint(eager=True)
    streets = (routing_graph(clipped).join(cells.withColumnRenamed("node", "u"), "u")
               .join(cells.select(F.col("node").alias("v"), F.col("cell").alias("v_cell")), "v").select(*STREET_COLUMNS).checkpoint(eager=True).toDF(*STREET_COLUMNS))
    origins = trips.select("region", "origin").distinct().join(cells.withColumnRenamed("node", "origin"), "origin")
    paths = trace_paths(trips, cell_entries(streets, origins), streets, cells)
    return trips.join(paths, ["region", "trip_id"]).select(
        "region", "trip_id", "dist", "path", (F.size("path") - 1).cast("int").alias("num_stops"),
        "speed_mph", "vehicle_type", "start_time")


def route_features(routes: DataFrame, nodes: DataFrame) -> DataFrame:
    """LineString through the path's nodes with distance, duration and stops."""
    coords = nodes.select("node_id", "x", "y").dropDuplicates(["node_id"])
    steps = routes.select("region", "trip_id", F.posexplode("path").alias("pos", "node_id")).join(coords, "node_id")
    lines = steps.groupBy("region", "trip_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "x", "y"))),
                    lambda s: geo.point(s["x"], s["y"])).alias("pts"))
    return routes.join(lines, ["region", "trip_id"]).select(
        "region", F.col("trip_id").alias("route_id"), F.col("dist").alias("distance"),
        (F.col("dist") / METRES_PER_MILE / F.col("speed_mph") * 60).alias("duration"),
        "vehicle_type", "start_time", "num_stops", geo.make_linestring(F.col("pts")).alias("geometry"))


def route_summary_by_vehicle(features: DataFrame) -> DataFrame:
    return features.groupBy("region", "vehicle_type").agg(
        F.count("*").alias("route_count"), F.sum("distance").alias("total_distance"),
        F.avg("duration").alias("mean_duration"))


def _network(spark, data_dir):
    nodes = catalog.read_table(spark, data_dir, "street_nodes")
    edges = catalog.read_table(spark, data_dir, "street_edges")
    boundaries = catalog.read_table(spark, data_dir, "boundaries")
    return nodes, clip_network(nodes, edges, boundaries).checkpoint(eager=True)


@spark_job
def clip_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _network(spark, data_dir)[1]


@spark_job
def sample_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_trips(_network(spark, data_dir)[1])


def _routes(spark, data_dir):
    nodes, clipped = _network(spark, data_dir)
    trips = sample_trips(clipped).checkpoint(eager=True)
    return nodes, shortest_routes(clipped, trips, nodes)


@spark_job
def shortest_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _nodes, routes = _routes(spark, data_dir)
    return routes.select("region", "trip_id", F.col("dist").alias("distance"), "path", "num_stops")


@spark_job
def route_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, routes = _routes(spark, data_dir)
    return route_features(routes, nodes)


@spark_job
def route_summary_by_vehicle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, routes = _routes(spark, data_dir)
    return route_summary_by_vehicle(route_features(routes, nodes))

