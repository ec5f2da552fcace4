"""Output storage: published Parquet tables, CSV files and scratch space on the shared file system."""
