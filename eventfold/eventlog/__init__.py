"""Parse and analyze Spark event logs as tables, across many applications."""
