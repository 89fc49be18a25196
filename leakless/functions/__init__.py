"""Column expressions: cleaning, engineered features and reproducible hashing."""
