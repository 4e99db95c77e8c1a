"""Per-user reports from clean events. The guest checkout user is a hot key, causing heavy skew."""
