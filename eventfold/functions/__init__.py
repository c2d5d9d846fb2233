"""Column expressions that run in the JVM and work in both batch and streaming queries."""
