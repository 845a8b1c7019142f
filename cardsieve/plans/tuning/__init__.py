"""Analyses for tuning thresholds, window lengths and the allowed lateness."""
