"""Data sources and sinks: files, topics, tables, indexes and exports."""
