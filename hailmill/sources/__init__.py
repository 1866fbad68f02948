"""Data sources and sinks: input tables, raw files, lake tables and documents."""
