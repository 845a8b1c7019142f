"""Detect suspicious behaviour that the two fixed rules miss."""
