"""Operators that prepare language-model training data: tokens, search, sharding, packing, scoring, near duplicates."""
