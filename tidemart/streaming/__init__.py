"""Structured Streaming jobs: topic readers, batch-idempotent sinks and the warehouse run."""
