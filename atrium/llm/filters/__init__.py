"""Document- and line-level filters for training data."""
