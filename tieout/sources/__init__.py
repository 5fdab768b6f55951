"""Reading the input tables and extract files, and writing partitioned Parquet tables."""
