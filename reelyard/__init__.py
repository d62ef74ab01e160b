"""Spark jobs for a film store and for a graph of TV episodes and their viewers."""

__version__ = "0.2.0"
