"""Storage I/O for input tables, bronze directories, Parquet tables and state."""
