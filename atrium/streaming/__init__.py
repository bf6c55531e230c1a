"""Structured Streaming jobs that incrementally update tables as new data arrives.

These jobs do not use watermarks. Late-arriving readings are always processed, so the final tables
match a batch run over the same rows.
"""
