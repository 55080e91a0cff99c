"""Deduplicate passages across documents using suffix arrays, keeping the earliest occurrence."""
