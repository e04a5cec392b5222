"""vectorlake: vector-layer data work as Spark DataFrame jobs.

The package loads uploaded vector files (CSV, GeoJSON, shapefile, GeoPackage)
into layer tables, standardizes coordinate systems and repairs geometry,
profiles and describes layers, runs spatial joins, street routing and spatial
sampling, and exports layers.  Every public job takes and returns DataFrames so
that one job covers every layer of a store at once.
"""

from vectorlake.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
