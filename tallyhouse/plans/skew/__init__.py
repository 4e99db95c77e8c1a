"""Hot key detection and reports on sales data that is heavily skewed towards one region."""
