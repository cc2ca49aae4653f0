"""Sources and sinks: table loading, topic ingest, publishing, text export and upserts."""
