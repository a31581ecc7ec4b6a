"""Ingest, storage, statistics and models for daily station temperatures, on Spark."""
