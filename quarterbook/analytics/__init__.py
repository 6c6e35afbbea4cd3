"""Financial metrics, histories and relationships derived from the filings."""
