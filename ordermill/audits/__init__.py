"""Data quality audits for the landing feed, staged loads and the warehouse table."""
