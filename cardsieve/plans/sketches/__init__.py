"""Approximate traffic statistics from mergeable sketches."""
