"""Streaming jobs and their shared infrastructure: triggers, checkpoints, sinks and monitoring."""
