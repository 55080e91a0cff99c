"""PySpark jobs for a card issuer's nightly warehouse load and fraud report."""

__version__ = "0.1.0"
