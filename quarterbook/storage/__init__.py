"""Output storage: the warehouse, merged tables and file exports."""
