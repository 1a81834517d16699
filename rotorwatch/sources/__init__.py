"""Data sources and sinks: input tables, folders, catalog tables, topics and brokers."""
