"""Corpus operator utilities: flat arrays, batching, key matching, tiling and clustering."""
