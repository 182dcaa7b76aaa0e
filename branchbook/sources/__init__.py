"""Data I/O: declared schemas, raw lines, Parquet tables, exports and checkpoints."""
