"""Restartable multi-step pipelines across the raw, intermediate and processed layers."""
