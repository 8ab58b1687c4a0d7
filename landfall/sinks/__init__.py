"""Sinks: Avro, Parquet, JSON lines, console, keyed messages."""
