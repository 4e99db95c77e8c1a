"""Incremental loads that update the event layers without a full rebuild."""
