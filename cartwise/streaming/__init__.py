"""Structured Streaming jobs: interaction ingestion, hourly activity and request scoring."""
