"""Stores: master data, KPIs, peer benchmarks and scores."""
