"""Storage layer: the lake's Parquet tables and the shared scratch folder."""

from placelake.lake.store import Lake, Table

__all__ = ["Lake", "Table"]
