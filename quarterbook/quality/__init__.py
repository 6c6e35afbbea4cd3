"""Declarative data quality rules, standalone checks and audits for the loaded data."""
