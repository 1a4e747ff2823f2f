"""Email reach and reminder effectiveness reports."""
