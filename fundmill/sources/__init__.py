"""Readers for published files and input tables, and the Parquet tables that jobs maintain."""
