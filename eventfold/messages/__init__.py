"""Batch and stream processing of broker topics: sensor readings, customers and transactions."""
