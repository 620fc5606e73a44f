"""Storage I/O for CSV exports, Parquet tables and the warehouse journal."""
