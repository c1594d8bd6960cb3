"""Readers for Parquet extracts, CSV folders, object stores, catalog tables and landing zone files."""
