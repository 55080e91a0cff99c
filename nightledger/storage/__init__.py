"""Storage layer: the published warehouse, its watermarks and shared scratch space."""
