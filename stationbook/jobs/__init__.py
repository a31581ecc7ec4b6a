"""Batch jobs that write data: ingest, processing, topic maintenance and derived tables."""
