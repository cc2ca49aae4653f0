"""Event analytics on Spark: windowed reports, stream pairing, alerts, stock and
basket ledgers, spatial trip analysis, and the ingest, publish and upsert jobs
around them, for stored tables and Structured Streaming alike."""

__all__ = ["session"]
