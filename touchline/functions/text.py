"""Text comparison that ignores case and trailing spaces, matching the operational system."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, rtrim, upper


def normalize_text(text: Column | str) -> Column:
    """Lowercase and right-trim text for comparison. Leading spaces and accents are preserved."""
    return lower(rtrim(text))


def format_code(text: Column | str) -> Column:
    """Uppercase and right-trim a code for display."""
    return upper(rtrim(text))


def is_code(text: Column | str, *codes: str) -> Column:
    """Check whether the normalized text matches any of the codes.

    Null input returns null, so a negated filter still excludes nulls.
    """
    return normalize_text(text).isin([code.lower() for code in codes])
