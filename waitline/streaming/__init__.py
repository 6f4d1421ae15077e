"""Structured Streaming jobs: incremental ingestion and live boards."""
