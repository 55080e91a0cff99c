"""Readers for the operational database, incoming files in the inbox and stored tables."""
