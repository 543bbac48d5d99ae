"""Tracker health checks: data quality issues that could distort downstream metrics."""
