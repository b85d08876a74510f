"""Ingest, load and report on daily per-city observations with Apache Spark."""

__version__ = "0.1.0"
