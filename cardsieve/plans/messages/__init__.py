"""Inspect topic contents and move data between topics, stores and databases."""
