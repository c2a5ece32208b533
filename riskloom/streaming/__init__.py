"""Structured Streaming jobs: topic decoding, ingestion with quarantine,
micro-batch upserts and event-time window aggregates."""
