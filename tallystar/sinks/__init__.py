"""Writers for Parquet tables, CSV exports, BI catalog tables and mutable tables."""
