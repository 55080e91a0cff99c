"""Job definitions, grouped by warehouse subject area."""
