"""Spark jobs that ingest, clean, publish and audit releases of medical procedure codes."""

__version__ = "0.1.0"
