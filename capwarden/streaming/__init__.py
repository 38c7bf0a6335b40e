"""Continuous ingestion of capacity arrivals and registry pages with Structured Streaming."""
