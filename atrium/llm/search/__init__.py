"""Exact similarity search over embedding vectors."""
