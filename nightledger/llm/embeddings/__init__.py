"""Near-duplicate detection for embeddings using cross-polytope locality-sensitive hashing (LSH)."""
