"""Employee sales totals, ranks and month-over-month changes."""
