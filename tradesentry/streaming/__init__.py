"""Structured Streaming versions of the jobs: ingest, watermarked detectors, store upkeep, preview."""
