"""Readers: CSV extracts as text, landed Parquet under a declared schema, bronze folders."""
