"""Graph analysis of clients and cards linked by shared identifiers and terminals."""
