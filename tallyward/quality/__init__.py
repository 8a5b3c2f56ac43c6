"""Data quality: source validation, reconciliations, and reports of rows that the mart drops or duplicates."""
