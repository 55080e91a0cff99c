"""Iterative join-based graph algorithms that materialize intermediate state to truncate lineage."""
