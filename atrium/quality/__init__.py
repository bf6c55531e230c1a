"""Data quality: table profiling, source file validation and key integrity checks."""
