"""Readers for the raw marketplace extracts and their declared schemas."""

from mercato.sources.raw import RAW_TABLES, Raw, load_raw, load_raw_csv, read_raw, read_raw_csv

__all__ = ["RAW_TABLES", "Raw", "load_raw", "load_raw_csv", "read_raw", "read_raw_csv"]
