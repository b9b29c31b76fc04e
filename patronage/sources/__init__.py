"""Data sources and sinks: the lake, source databases and the warehouse."""
