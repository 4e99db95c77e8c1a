"""Ingestion of shop events from CSV files with malformed lines and header drift."""
