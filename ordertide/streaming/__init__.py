"""Structured Streaming jobs: order ingest into committed batch stores, live metrics,
stream deduplication, flat-line export and late-event accounting."""
