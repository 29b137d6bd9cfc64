"""Data sources and sinks: input directories, lake tables, topics and databases."""
