"""Structured Streaming jobs: file ingest, message publish and consume, click-stream windows and state."""
