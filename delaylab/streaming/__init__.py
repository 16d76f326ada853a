"""Structured Streaming jobs: enrichment and scoring of flights arriving as files."""
