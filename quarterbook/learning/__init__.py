"""Machine learning models trained on the filings."""
