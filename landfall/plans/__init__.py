"""End-to-end jobs, and query entry points that run them over a folder of tables."""
