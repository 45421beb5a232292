"""Data sources and sinks: the raw extract, external databases and stored tables."""
