"""Checkpointed streaming queries that process all available data and then stop."""
