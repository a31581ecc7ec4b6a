"""Data sources and sinks: input files, stores and external services."""
