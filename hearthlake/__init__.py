"""Spark jobs that turn a property portal's search logs into a data lake and report on it."""

__version__ = "0.1.0"
