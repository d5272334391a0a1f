"""Structured Streaming jobs for continuous ingestion and real-time metrics."""
