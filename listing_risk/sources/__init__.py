"""Reading and writing the stored layers: tables, JSON snapshots, silver and gold Parquet."""
