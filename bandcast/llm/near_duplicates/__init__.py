"""Near-duplicate detection using min-max hashing, verified against the full shingle sets."""
