"""Column expressions shared by the jobs. Nothing here reads, shuffles or writes data."""
