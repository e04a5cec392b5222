"""Attribute profiles against a plain-Python computation of the same rules."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.geometry_cases import features_df, point
from vectorlake.catalog import GEOM_DDL
from vectorlake.operators import insight, profile


def _load_json(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=lambda c: {"NaN": math.nan, "Infinity": math.inf,
                                                      "-Infinity": -math.inf}[c])
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _is_null(v):
    return v is None or (isinstance(v, float) and not math.isfinite(v))


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "integer" if v == int(v) else "double"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _key(v):
    k = _kind(v)
    if k in ("integer", "double"):
        return ("n", v)
    if k in ("array", "object"):
        return (k, json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True))
    return (k, v)


def python_profile(rows):
    """rows: (id, layer_id, properties text). Returns per (layer, attribute) facts."""
    feats = {}
    for fid, layer, text in rows:
        feats[fid] = (layer, _load_json(text))
    first = {}
    values = defaultdict(list)
    sizes = Counter()
    for fid in sorted(feats):
        layer, obj = feats[fid]
        sizes[layer] += 1
        for pos, (k, v) in enumerate((obj or {}).items()):
            first.setdefault((layer, k), (fid, pos))
            if not _is_null(v):
                values[(layer, k)].append((fid, v))
    out = {}
    for (layer, k), (fid, pos) in first.items():
        vals = values[(layer, k)]
        kinds = {_kind(v) for _, v in vals}
        if not vals:
            dtype = None
        elif kinds == {"integer"}:
            dtype = "integer"
        elif kinds <= {"integer", "double"}:
            dtype = "double"
        elif kinds in ({"boolean"}, {"string"}):
            dtype = kinds.pop()
        else:
            dtype = "mixed"
        distinct = len({_key(v) for _, v in vals})
        out[(layer, k)] = {"nonnull": len(vals), "n": sizes[layer], "distinct": distinct, "data_type": dtype,
                           "first": (fid, pos)}
    return out, sizes


@pytest.fixture(scope="module")
def sample(data_root):
    path = os.path.join(data_root, "sf0.001", "stored_features.parquet")
    table = pq.read_table(path, columns=["id", "layer_id", "properties"]).to_pylist()
    return [(r["id"], r["layer_id"], r["properties"]) for r in table]


def test_quality_profile_matches_python(spark, data_root, sample):
    expected, _sizes = python_profile(sample)
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "stored_features.parquet"))
    got = {(r["layer_id"], r["attribute"]): r for r in profile.data_quality_profile(profile.LayerProfile(raw)).collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        r = got[key]
        assert r["data_type"] == e["data_type"], key
        assert r["completeness"] == pytest.approx(100.0 * e["nonnull"] / e["n"]), key
        assert r["unique_values"] == e["distinct"] + (1 if e["nonnull"] < e["n"] else 0), key


def test_attribute_order_matches_python(spark, data_root, sample):
    expected, _ = python_profile(sample)
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "stored_features.parquet"))
    got = profile.catalog_layer_attributes(profile.LayerProfile(raw)).collect()
    by_layer = defaultdict(list)
    for r in got:
        by_layer[r["layer_id"]].append((r["position"], r["attribute"]))
    for layer, items in by_layer.items():
        names = [a for _, a in sorted(items)]
        want = [k for (lay, k), _ in sorted(((key, e) for key, e in expected.items() if key[0] == layer),
                                            key=lambda kv: kv[1]["first"])]
        assert names == want


def test_odd_values(spark):
    # Made-up property objects covering NaN tokens, mixed kinds, lists and a repeated row.
    rows = [
        (1, 7, point(0, 0), '{"a": 1, "b": "x", "c": NaN, "d": [1, 2], "e": true}'),
        (2, 7, point(1, 1), '{"a": 1.0, "b": "3", "c": 2.5, "e": false, "f": null}'),
        (2, 7, point(1, 1), '{"a": 1.0, "b": "3", "c": 2.5, "e": false, "f": null}'),
        (3, 7, point(2, 2), None),
        (4, 7, point(3, 3), '{"b": 3, "a": Infinity}'),
    ]
    p = profile.LayerProfile(features_df(spark, rows))
    q = {r["attribute"]: r for r in profile.data_quality_profile(p).collect()}
    assert [r["attribute"] for r in sorted(profile.catalog_layer_attributes(p).collect(),
                                           key=lambda r: r["position"])] == ["a", "b", "c", "d", "e", "f"]
    assert q["a"]["data_type"] == "integer" and q["a"]["unique_values"] == 2
    assert q["a"]["completeness"] == pytest.approx(50.0)
    assert q["b"]["data_type"] == "mixed" and q["b"]["unique_values"] == 4
    assert q["c"]["data_type"] == "double" and q["c"]["mean"] == 2.5 and q["c"]["std"] is None
    assert q["f"]["data_type"] is None and q["f"]["unique_values"] == 1
    mixed = {r["attribute"]: r["found_types"] for r in profile.mixed_type_attributes(p).collect()}
    assert mixed == {"b": ["number", "string"]}
    modes = {r["attribute"]: (r["mode"], r["mode_count"]) for r in profile.column_modes(p).collect()}
    assert modes["a"] == ("1", 2)
    assert modes["e"] == ("False", 1)
    samples = [r["value"] for r in sorted(profile.column_samples(p).where("attribute = 'd'").collect(),
                                          key=lambda r: r["position"])]
    assert samples == ["[1,2]"]


def test_common_terms_rank_and_filter(spark):
    rows = [(i, 1, point(i, i), json.dumps({"kind": v})) for i, v in
            enumerate(["City Park", "City Park", "Lake", "Lake", "Lake", "Park-2", "x", "x", "x", "x"])]
    p = profile.LayerProfile(features_df(spark, rows))
    terms = [(r["rank"], r["term"], r["count"]) for r in
             sorted(profile.common_terms(profile.column_samples(p)).collect(), key=lambda r: r["rank"])]
    # Tokens: x 4, Park 3 (first seen before Lake), Lake 3, City 2, then '-' (rank 5, not alphabetic).
    assert terms == [(1, "x", 4), (2, "Park", 3), (3, "Lake", 3), (4, "City", 2)]


def test_numbers_count_by_value(spark):
    columns = {
        "whole": ["8.0", "7", "7e0", "-0.0", "0"],
        "some": ["3", "2.5", "2.50", "25e-1", "1e2"],
        "large": ["9007199254740992", "9007199254740993", "9007199254740993", "9007199254740992", "1e22"],
        "small": ["1e-20", "1.5e-7", "-0.00012", "0.1", "123456789.125"],
        "lists": ["[1]", "[2]", "[1]", "null", "null"],
    }
    rows = [(i, 1, point(i, i), "{" + ", ".join(f'"{k}": {v[i]}' for k, v in columns.items()) + "}") for i in range(5)]
    p = profile.LayerProfile(features_df(spark, rows))
    types = {r["attribute"]: r["attribute_type"] for r in profile.catalog_layer_attributes(p).collect()}
    assert types == {"whole": "integer", "some": "double", "large": "integer", "small": "double", "lists": "array"}
    quality = {r["attribute"]: (r["data_type"], r["unique_values"]) for r in profile.data_quality_profile(p).collect()}
    assert quality == {"whole": ("integer", 3), "some": ("double", 3), "large": ("integer", 3), "small": ("double", 5),
                       "lists": ("mixed", 3)}
    modes = {r["attribute"]: (r["mode"], r["mode_count"]) for r in profile.column_modes(p).collect()}
    assert modes["whole"] == ("0", 2) and modes["some"] == ("2.5", 3) and modes["large"] == ("9007199254740992", 2)
    assert modes["small"] == ("-0.00012", 1)
    samples = profile.column_samples(p).where("attribute in ('large', 'small')").orderBy("attribute", "position").collect()
    assert [r["value"] for r in samples] == [
        "9007199254740992", "9007199254740993", "9007199254740993", "9007199254740992", "1" + "0" * 22,
        "0." + "0" * 19 + "1", "0.00000015", "-0.00012", "0.1", "123456789.125"]


def test_cardinality_sketches_of_few_values_are_small_and_exact(spark):
    """A made-up layer: one attribute with three values, one without any, one with 20,000."""
    rows = spark.range(20000).selectExpr("id", "1L as layer_id", "to_json(named_struct('few', id % 3, 'many', id), map('ignoreNullFields', 'false')) as p")
    rows = rows.selectExpr("id", "layer_id", "concat('{\"none\": null, ', substring(p, 2)) as properties", f"cast(null as {GEOM_DDL}) as geometry")
    found = profile.approx_attribute_cardinality(profile.LayerProfile(rows))
    assert "hll_sketch_agg" in found._jdf.queryExecution().executedPlan().toString()  # its buffers grow with the values
    counts = {r["attribute"]: r["distinct_estimate"] for r in found.collect()}
    assert counts["few"] == 3 and counts["none"] == 0 and counts["many"] == pytest.approx(20000, rel=0.05)


def test_clustering_values_are_saved_before_they_are_scaled(spark, small_dir):
    from vectorlake.operators import insight
    plan = insight.cluster_inputs_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "from_json" not in plan


def test_names_count_only_the_values_of_the_best_attribute(spark, small_dir, monkeypatch):
    counted, column_modes = [], profile.column_modes
    monkeypatch.setattr(profile, "column_modes", lambda p: counted.append(p.values) or column_modes(p))
    names = insight.suggest_layer_name_job(spark, small_dir).collect()
    per_layer = counted[0].groupBy("layer_id").agg(F.count_distinct("attribute").alias("n")).collect()
    assert len(names) >= len(per_layer) > 0 and {r["n"] for r in per_layer} == {1}
