"""Spark jobs for two reservation systems: room stays and itemised service appointments."""

__version__ = "0.1.0"
