"""Partitioning, file layout and layout audits for the regional tables."""
