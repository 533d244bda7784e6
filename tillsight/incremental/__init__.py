"""Incremental updates that apply new data to stored tables without a full rebuild."""
