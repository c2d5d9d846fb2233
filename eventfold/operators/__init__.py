"""General-purpose DataFrame operators that are robust to key skew."""
