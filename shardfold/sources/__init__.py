"""Readers and writers: Parquet folders, text files, JDBC, catalog tables and the versioned lake."""

from shardfold.sources.files import ParquetFolder, text_scan
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec, read_manifest, registry_pairs

__all__ = ["Lake", "ParquetFolder", "TableSpec", "read_manifest", "registry_pairs", "text_scan"]
