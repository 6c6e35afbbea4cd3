"""Staging views, fact tables, statement tables and nested filing documents."""
