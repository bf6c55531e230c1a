"""Tenant mix constraints, what-if scenarios, area allocation and recommendations."""
