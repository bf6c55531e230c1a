"""Spark ML models for store performance and for store and mall segmentation."""
