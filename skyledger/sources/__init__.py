"""Data sources and sinks: tables, topics and the history service."""
