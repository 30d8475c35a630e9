"""Ingest, clean, warehouse and analyse event calendars with Apache Spark."""

__version__ = "0.1.0"
