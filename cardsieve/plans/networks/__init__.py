"""Network analysis of users linked by large transactions at the same location and time."""
