"""Structured Streaming jobs: continuous ingest, label attachment and running monitors."""
