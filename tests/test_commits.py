"""Store commits: all or nothing, one writer at a time, and stream runs that are cut off."""

from __future__ import annotations

import datetime as dt
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vectorlake.plans.store import LayerStore, StoreConflict, delete_layers, reset_tables
from vectorlake.session import scratch_path


def _store(spark) -> LayerStore:
    store = LayerStore(spark, scratch_path(spark, "store"))
    reset_tables(store, "init")
    return store


def _history(spark, *ids):
    return spark.createDataFrame([(i, i) for i in ids], "id bigint, layer_id bigint").selectExpr(
        "id", "'f' filename", "'csv' file_type", "layer_id", "'success' status", "null error_message",
        "current_timestamp() uploaded_at")


def test_a_failed_transaction_changes_nothing(spark):
    store = _store(spark)
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.append("upload_history", _history(spark, 1))
        assert store.row_count("upload_history") == 1
        _ = 1 / 0
    assert store.row_count("upload_history") == 0


def test_the_later_of_two_writers_is_told(spark):
    store = _store(spark)
    other = LayerStore(spark, store.root)
    with pytest.raises(StoreConflict), store.transaction():
        store.append("upload_history", _history(spark, 1))
        other.append("upload_history", _history(spark, 2))
    assert [r["id"] for r in store.read("upload_history").collect()] == [2]


def test_deleting_layers_writes_only_their_ids(spark):
    store = _store(spark)
    features = spark.range(6).selectExpr("id", "id % 3 as layer_id", "null as geometry", "'{}' as properties",
                                         "current_timestamp() as created_at")
    store.append("stored_features", features)
    before = store.folders("stored_features")
    requests = spark.createDataFrame([(1, "delete"), (1, "Delete"), (9, "delete"), (2, "restyle"), (None, "delete")],
                                     "layer_id bigint, action string")
    report = {r["layer_id"]: r["features_deleted"] for r in delete_layers(store, requests).collect()}
    assert report == {1: 2, 9: 0, None: 0}
    assert store.folders("stored_features")[:-1] == before
    assert sorted(r["id"] for r in store.read("stored_features").collect()) == [0, 2, 3, 5]
    # An id that is used again later keeps its new features.
    store.append("stored_features", features.where("id = 1"))
    store.compact("stored_features")
    assert len(store.folders("stored_features")) == 1
    assert sorted(r["id"] for r in store.read("stored_features").collect()) == [0, 1, 2, 3, 5]


def _landing_area(folder) -> str:
    """Made-up uploads: two CSV files, one of another type, and a replayed row."""
    day = dt.datetime(2026, 6, 1)
    names = [(1, "wells.csv", "csv"), (2, "ponds.csv", "csv"), (3, "notes.txt", "csv"), (1, "wells.csv", "csv")]
    files = [{"file_id": i, "request_id": f"r{i}", "file_name": name, "declared_type": kind, "size_bytes": 10,
              "arrived_at": day, "requested_name": f"layer {i}", "requested_description": "made up",
              "lat_column": None, "lon_column": None, "selected_layer": None} for i, name, kind in names]
    text = ("lat_column", "lon_column", "selected_layer")
    schema = pa.schema([(k, pa.string() if k in text else pa.timestamp("us", "UTC") if k == "arrived_at"
                         else pa.array([files[0][k]]).type) for k in files[0]])
    pq.write_table(pa.Table.from_pylist(files, schema), folder / "landing_files.parquet")
    lines = [{"file_id": i, "line_no": n, "line": line} for i in (1, 2)
             for n, line in enumerate(["lat,lon,depth", "1.5,2.5,7", "3,4,9"])]
    pq.write_table(pa.Table.from_pylist(lines), folder / "csv_lines.parquet")
    return str(folder)
