"""Product, category and brand reports built from cleaned events and the product catalogue."""
