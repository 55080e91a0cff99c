"""Maintain the SCD Type 2 history tables for cards, accounts, clients and terminals."""
