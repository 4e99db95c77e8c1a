"""Medallion pipeline for raw shop events, with bronze, quarantine, silver and gold layers."""
