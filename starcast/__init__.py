"""Starcast: Spark jobs that predict star ratings for users and businesses."""

__version__ = "0.2.0"
