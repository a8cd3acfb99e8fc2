"""Starmill: rating analytics and movie recommenders as Spark jobs."""

__version__ = "0.1.0"
