"""Token counting, encoding and token id storage."""
