"""Read input tables by name and persist output and intermediate tables."""
