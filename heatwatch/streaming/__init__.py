"""Structured Streaming jobs: relay, enrichment, loading and live dashboard tables."""
