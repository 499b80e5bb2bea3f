"""Data sources and sinks: stored tables, databases, landing files and the warehouse."""
