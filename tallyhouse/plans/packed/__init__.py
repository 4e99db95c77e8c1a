"""Transactions with multiple fields encoded in a single hyphen-delimited description."""
