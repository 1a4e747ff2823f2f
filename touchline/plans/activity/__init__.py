"""The activity report, its sections and its variants."""
