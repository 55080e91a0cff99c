"""Exact deduplication against previously seen documents, indexed by a minimal perfect hash."""
