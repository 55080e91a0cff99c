"""Data quality and reconciliation checks for the sources and the warehouse."""
