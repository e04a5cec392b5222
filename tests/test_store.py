"""Store tables that hold no rows, numbering and naming of new layers, and k-means over several layers."""

from __future__ import annotations

import json
import math
import random

import pytest

from vectorlake.catalog import GEOM_DDL
from vectorlake.operators import insight
from vectorlake.operators.insight import kmeans_all_layers
from vectorlake.plans.store import STORE_TABLES, LayerStore, layer_documents, reset_tables, with_sequence
from vectorlake.session import checkpoint_counting, scratch_path


@pytest.mark.parametrize("mode", ["truncate", "reset"])
def test_emptied_tables_keep_their_schemas(spark, mode):
    store = LayerStore(spark, scratch_path(spark, "store"))
    reset_tables(store, "init")
    row = spark.range(1).selectExpr("id", "id as layer_id", "'a' as name", "'double' as attribute_type", "null as description")
    store.append("layer_attributes", row)
    assert {r.table_name: r.row_count for r in reset_tables(store, "check").collect()}["layer_attributes"] == 1
    assert [r.row_count for r in reset_tables(store, mode).collect()] == [0] * len(STORE_TABLES)
    assert all(store.read(name).schema.names == store.schema(name).names for name in STORE_TABLES)


def test_appending_no_features_leaves_the_table_readable(spark):
    store = LayerStore(spark, scratch_path(spark, "store"))
    nothing = spark.createDataFrame([], store.schema("stored_features"))
    store.append("stored_features", nothing)
    store.append("stored_features", nothing)
    assert store.row_count("stored_features") == 0


def test_every_vector_is_with_its_nearest_centre(spark):
    """Overlapping clouds, where stopping early would leave vectors with a farther centre."""
    draw = random.Random(5)
    rows = [(layer, i, [draw.gauss(i % 4, 1.0), draw.gauss(layer, 1.0)]) for layer in (1, 2, 3) for i in range(150)]
    rows += [(4, i, [1.0, 1.0]) for i in range(5)]
    labels = kmeans_all_layers(spark.createDataFrame(rows, "layer_id long, id long, v array<double>")).collect()
    assert len(labels) == len(rows)
    place = {(layer, i): v for layer, i, v in rows}
    members: dict[tuple, list[list[float]]] = {}
    for r in labels:
        members.setdefault((r.layer_id, r.label), []).append(place[r.layer_id, r.id])
    centres = {key: [sum(x) / len(v) for x in zip(*v)] for key, v in members.items()}
    assert sum(layer == 4 for layer, _ in centres) == 1 and sum(layer == 1 for layer, _ in centres) == 5
    for (layer, label), own in members.items():
        for v in own:
            nearest = min(math.dist(v, c) ** 2 for (of, _), c in centres.items() if of == layer)
            assert math.dist(v, centres[layer, label]) ** 2 <= nearest * (1 + 1e-6) + 1e-18


def test_clustering_rounds_return_sums_and_leave_out_settled_layers(spark, monkeypatch):
    """Layer 1 lies in several blocks and layers 2 to 40 in one each; all get the clusters of plain Lloyd rounds."""
    monkeypatch.setattr(insight, "checkpoint_counting", lambda df, condition: rounds.append(kept := checkpoint_counting(df, condition)) or kept)
    rounds: list = []
    draw = random.Random(7)
    rows = [(1 if i < 900 else 2 + i % 39, i, [draw.gauss(i % 5, 0.7), draw.gauss(i % 3, 0.7)]) for i in range(2000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 250)
    try:
        vectors = spark.createDataFrame(rows, "layer_id long, id long, v array<double>")
        labels = {(r.layer_id, r.id): r.label for r in kmeans_all_layers(vectors).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert labels.keys() == {(layer, i) for layer, i, _ in rows}
    for layer in range(1, 41):
        own = [(i, v) for of, i, v in rows if of == layer]
        centres = {k: [sum(x) / len(x) for x in zip(*(v for i, v in own if labels[layer, i] == k))] for k in {labels[layer, i] for i, _ in own}}
        assert len(centres) == 5
        for i, v in own:
            assert math.dist(v, centres[labels[layer, i]]) ** 2 <= min(math.dist(v, c) ** 2 for c in centres.values()) * (1 + 1e-6)
    assert rounds[0][0].count() == 40 and rounds[0][1] < 8 and rounds[-1][1] == 0
    assert all(kept.count() == before for (_, before), (kept, _) in zip(rounds, rounds[1:]))


def test_numbers_follow_the_order_without_gaps(spark):
    rows = spark.range(0, 1000, numPartitions=7).selectExpr("id", "(id * 37) % 1000 as place")
    got = with_sequence(rows, ["place"], 5, "n").collect()
    assert sorted((r.place, r.n) for r in got) == [(i, i + 5) for i in range(1000)]
    assert with_sequence(rows.limit(0), ["place"], 1).count() == 0


def test_layer_documents_are_whole_json(spark):
    def point(x):
        return {"type": "Point", "parts": [{"dim": 0, "rings": [[{"x": x, "y": 1.0, "z": None}]]}]}

    rows = [(i, 1 if i < 6 else 2, point(float(i)), '{"a": "x, ]}"}') for i in range(7)]
    rows += [(0, 1, point(0.0), '{"a": "x, ]}"}'), (8, 9, point(1.0), "{}"), (9, 2, None, None)]
    features = spark.createDataFrame(rows, f"id bigint, layer_id bigint, geometry {GEOM_DDL}, properties string")
    layers = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    pieces = layer_documents(layers, features, per_piece=2).orderBy("layer_id", "piece_no").collect()
    assert [(r["layer_id"], r["piece_no"], r["feature_count"]) for r in pieces] == [
        (1, 1, 6), (1, 2, 6), (1, 3, 6), (2, 1, 2)]
    for layer, ids in ((1, {0, 1, 2, 3, 4, 5}), (2, {6, 9})):
        document = json.loads("".join(r["body"] for r in pieces if r["layer_id"] == layer))
        assert document["type"] == "FeatureCollection"
        assert sorted(f["properties"]["id"] for f in document["features"]) == sorted(ids)
