"""Readers and writers: Parquet tables, CSV sheets, JSON Lines logs, request bodies."""
