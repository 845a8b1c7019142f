"""Queues, profiles and case summaries for analysts."""
