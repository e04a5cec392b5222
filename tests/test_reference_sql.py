"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb

from vectorlake.operators import exchange, layer_stats
from vectorlake.plans import store


def _duck(data_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_crs_report_matches_sql(spark, mid_dir):
    want = sorted(_duck(mid_dir, layer_stats.CRS_REPORT_SQL, ["spatial_layers"]))
    got = sorted(tuple(r) for r in layer_stats.crs_report_job(spark, mid_dir).collect())
    assert got == want


def test_layer_features_match_sql(spark, mid_dir):
    want = sorted(r[0] for r in _duck(mid_dir, exchange.LAYER_FEATURES_SQL, ["stored_features"]))
    got = sorted(r["id"] for r in exchange.layer_features_job(spark, mid_dir).collect())
    assert got == want


def test_table_counts_match_sql(spark, mid_dir):
    want = sorted(tuple(r) for r in _duck(mid_dir, store.TABLE_COUNTS_SQL, ["spatial_layers", "stored_features"]))
    got = sorted(tuple(r) for r in store.table_counts_job(spark, mid_dir).collect())
    assert got == want
