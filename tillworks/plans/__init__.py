"""Batch job entry points for a scheduler. Each job reads a source, writes a target and is idempotent."""
