"""Spatial joins, selection and routing against brute-force Python versions."""

from __future__ import annotations

import heapq
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from vectorlake.catalog import GEOM_DDL
from vectorlake.operators import network


def _table(data_root, name):
    return pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet")).to_pylist()


def _read(spark, data_root, name):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))


_LAYER_CACHE = {}


def _layer_of(data_root):
    if not _LAYER_CACHE:
        _LAYER_CACHE.update({r["id"]: r["layer_id"] for r in _table(data_root, "stored_features")})
    return _LAYER_CACHE


def test_shortest_routes_match_dijkstra(spark, data_root):
    nodes = _read(spark, data_root, "street_nodes")
    clipped = network.clip_network(nodes, _read(spark, data_root, "street_edges"), _read(spark, data_root, "boundaries"))
    edges = clipped.collect()
    trips = network.sample_trips(clipped)
    routes = {(r["region"], r["trip_id"]): r for r in network.shortest_routes(clipped, trips).collect()}
    graph = defaultdict(dict)
    for e in edges:
        if e["length"] is not None:
            w = graph[e["region"]].get((e["u"], e["v"]))
            graph[e["region"]][(e["u"], e["v"])] = e["length"] if w is None else min(w, e["length"])
    for t in trips.collect():
        adj = defaultdict(list)
        for (u, v), w in graph[t["region"]].items():
            adj[u].append((v, w))
        dist = {t["origin"]: 0.0}
        heap = [(0.0, t["origin"])]
        while heap:
            d, u = heapq.heappop(heap)
            if d > dist.get(u, math.inf):
                continue
            for v, w in adj[u]:
                if d + w < dist.get(v, math.inf):
                    dist[v] = d + w
                    heapq.heappush(heap, (d + w, v))
        key = (t["region"], t["trip_id"])
        if t["destination"] in dist:
            assert routes[key]["dist"] == pytest.approx(dist[t["destination"]], rel=1e-9)
            path = routes[key]["path"]
            assert path[0] == t["origin"] and path[-1] == t["destination"]
            assert sum(graph[t["region"]][(a, b)] for a, b in zip(path, path[1:])) == pytest.approx(
                routes[key]["dist"], rel=1e-9)
        else:
            assert key not in routes


def test_routes_need_rounds_for_cells_and_not_for_nodes(spark):
    """A street of 120 nodes in cells of 30, with a stretch without length both ways."""
    nodes = spark.range(120).selectExpr("id as node_id", "double(id) as x", "0D as y")
    there = nodes.where("node_id < 119").selectExpr("'r' as region", "node_id as u", "node_id + 1 as v", "0L as key",
                                                    "if(node_id between 20 and 70, 0D, 1D) as length")
    clipped = there.unionByName(there.selectExpr("region", "v as u", "u as v", "key", "length"))
    trips = spark.createDataFrame([("r", 0, 0, 119), ("r", 1, 100, 25)], "region string, trip_id int, origin bigint, destination bigint")
    trips = trips.selectExpr("*", "30D as speed_mph", "'car' as vehicle_type", "current_timestamp() as start_time")
    cells = network.street_cells(nodes.withColumnRenamed("node_id", "node"), 30)
    assert sorted(r["count"] for r in cells.groupBy("cell").count().collect()) == [30] * 4
    streets = network.routing_graph(clipped).selectExpr("region", "u div 30 as cell", "u", "v", "v div 30 as v_cell", "w")
    entries = network.cell_entries(streets, trips.selectExpr("region", "origin div 30 as cell", "origin"), max_rounds=5)
    assert entries.where("origin = 0 and node = 90").first()["legs"] == 3
    found = {r["trip_id"]: (r["dist"], r["path"]) for r in network.shortest_routes(clipped, trips, nodes, 30).collect()}
    assert found == {0: (68.0, list(range(120))), 1: (29.0, list(range(100, 24, -1)))}


def test_regions_are_dissolved_only_for_nodes_on_a_border(spark, monkeypatch):
    """Two pieces with a shared side at x = 1, the second with a hole, and a region apart."""
    def ring(x0, y0, x1, y1):
        return [(x0, y0, None), (x1, y0, None), (x1, y1, None), (x0, y1, None), (x0, y0, None)]
    pieces = [("a", 4326, ("Polygon", [(2, [ring(0.0, 0.0, 1.0, 1.0)])])), ("b", 4326, ("Polygon", [(2, [ring(5.0, 0.0, 6.0, 1.0)])])),
              ("a", 4326, ("Polygon", [(2, [ring(1.0, 0.0, 2.0, 1.0), ring(1.4, 0.4, 1.6, 0.6)])]))]
    boundaries = spark.createDataFrame(pieces, f"region string, srid int, geometry {GEOM_DDL}")
    places = [(1, 0.5, 0.5), (2, 1.2, 0.5), (3, 1.5, 0.5), (4, 5.5, 0.1), (5, 3.0, 0.5), (5, 3.0, 0.5), (1, 0.5, 0.5), (6, math.nan, 0.5)]
    seam = [(7, 1.0, 0.5), (8, 2.0, 0.5), (9, 1.0, 0.0), (10, 1.4, 0.5)]

    def inside(rows):
        nodes = spark.createDataFrame(rows, "node_id long, x double, y double")
        return sorted(tuple(r) for r in network.nodes_inside(nodes, boundaries).collect())
    assert inside(places + seam) == [("a", 1), ("a", 2), ("a", 7), ("b", 4)]
    monkeypatch.setattr(network, "region_table", None)
    assert inside(places) == [("a", 1), ("a", 2), ("b", 4)]


def test_long_chains_take_few_component_rounds(spark):
    chain = spark.range(3000).selectExpr("'r' as g", "id as a", "id + 1 as b")
    found = network.connected_components(chain.where("a != 2000"), max_rounds=4).groupBy("comp").count().collect()
    assert {r["comp"]: r["count"] for r in found} == {0: 2001, 2001: 1000}


def test_components_match_union_find(spark):
    edges = [("r", 1, 2), ("r", 2, 3), ("r", 5, 4), ("r", 7, 7), ("s", 1, 9), ("r", 9, 10), ("r", 10, 1)]
    df = spark.createDataFrame(edges, "g string, a bigint, b bigint")
    comps = {(r["g"], r["node"]): r["comp"] for r in network.connected_components(df).collect()}
    assert comps == {("r", 1): 1, ("r", 2): 1, ("r", 3): 1, ("r", 9): 1, ("r", 10): 1, ("r", 4): 4, ("r", 5): 4,
                     ("r", 7): 7, ("s", 1): 1, ("s", 9): 1}
