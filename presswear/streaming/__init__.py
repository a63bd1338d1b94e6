"""Structured Streaming jobs: continuous ingest of booking files and prescription refresh."""
