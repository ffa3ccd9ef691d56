"""Reading and writing tables: Parquet extracts, published databases and scratch space."""
