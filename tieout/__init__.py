"""Tieout: reconciliation and regulatory form loading as Spark jobs."""

__version__ = "0.1.0"
