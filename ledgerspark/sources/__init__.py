"""Data sources and sinks: input schemas, output tables and the shared scratch directory."""
