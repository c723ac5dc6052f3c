"""Structured Streaming ingest: bronze, the operational store and gold refreshes."""
