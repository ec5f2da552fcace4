"""Incremental updates that apply corrected and new files to stored tables without a full rebuild."""
