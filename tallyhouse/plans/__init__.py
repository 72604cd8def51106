"""Compositions of operators: the silver build, reports, ingestion and reconciliation."""
