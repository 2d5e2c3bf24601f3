"""Raw-table schemas, readers and writers (Parquet tables and headed CSV)."""
