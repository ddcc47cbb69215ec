"""Data sources and sinks: input tables, the lake, stored tables and the catalog."""
