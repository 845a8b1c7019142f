"""Evaluation metrics for the streaming and batch detectors."""
