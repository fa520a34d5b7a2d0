"""Batch operators: DataFrame transformations and writes to versioned tables."""
