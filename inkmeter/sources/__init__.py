"""Readers for Parquet tables, daily shards, raw JSON lines and relational databases."""
