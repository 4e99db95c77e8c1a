"""Error and latency reports from server logs."""
