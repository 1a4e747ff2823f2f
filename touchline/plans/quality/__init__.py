"""Source data quality audits that explain missing or duplicated report rows."""
