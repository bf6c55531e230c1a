"""Mall profiles and comparisons, tenant mix KPIs, and the mall scorecard."""
