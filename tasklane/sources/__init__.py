"""Data sources and sinks: datasets, topics, keyed tables and append-only logs."""
