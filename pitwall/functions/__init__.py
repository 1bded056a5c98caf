"""Column expressions: flags, deltas, bins, lookups, parsing, hashing, formatting."""
