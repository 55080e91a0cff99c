"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering."""
