"""Data sources and sinks: files, topics, versioned folders and catalog tables."""
