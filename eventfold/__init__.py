"""Batch and streaming analytics for keyed event data, on PySpark."""

__version__ = "0.1.0"
