"""Ingestion of raw files into lake tables."""
