"""Ingestion of source rows and inbox files into staging and the two fact tables."""
