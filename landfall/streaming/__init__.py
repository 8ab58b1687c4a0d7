"""Structured Streaming runs of the ingestion jobs over landed files."""
