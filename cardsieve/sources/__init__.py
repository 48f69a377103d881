"""I/O for feed files, Parquet tables, text reports, databases and scratch space."""
