"""Jobs that modify existing data: late-arriving corrections, erasure and retention."""
