"""Structured Streaming jobs that read deliveries, reports and predictions from file sources."""
