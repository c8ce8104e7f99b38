"""Column-level helpers: naming, money arithmetic, pattern matching, hashing."""
