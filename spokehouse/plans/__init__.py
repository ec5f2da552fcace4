"""The batch jobs that operate the warehouse: load, build, check and export."""
