"""Storage layer: output folders, scratch space and incrementally loaded tables."""
