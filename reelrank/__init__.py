"""Spark jobs for a movie rating site's charts, recommendations and search."""

__version__ = "0.1.0"
