"""Nightly batch that loads one day of changes and files, builds the report and publishes it."""
