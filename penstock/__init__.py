"""Spark jobs for water-network telemetry: ingestion, quality, fault detection and risk."""

__version__ = "0.1.0"
