"""Column-level profiles of the input tables."""
