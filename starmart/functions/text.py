"""Normalize manually entered text. Trimming removes only spaces, not other whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LABEL = "Unknown"
UNKNOWN_CODE = "unknown"
MIN_PHONE_DIGITS = 7


def tidy_label(text: Column | str) -> Column:
    """Trim a display label, preserving case. Null or empty results become 'Unknown'."""
    return _or_default(F.trim(text), UNKNOWN_LABEL)


def tidy_code(text: Column | str) -> Column:
    """Trim and lowercase a code for comparison. Null or empty results become 'unknown'."""
    return _or_default(_trim_and_lower(text), UNKNOWN_CODE)


def split_codes(text: Column | str, separator: str) -> Column:
    """Split a delimited string into distinct, non-empty codes, each trimmed and lowercased."""
    codes = F.transform(F.split(text, rf"\Q{separator}\E"), _trim_and_lower)
    return F.array_distinct(F.array_remove(codes, ""))


def value_pattern(text: Column | str) -> Column:
    """Return a format mask with '9' for each ASCII digit and 'A' for each ASCII letter."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]", "A"), "[0-9]", "9")


def normalize_email(text: Column | str) -> Column:
    """Trim and lowercase an email address. Values without '@' are placeholders and become null."""
    email = _trim_and_lower(text)
    return F.when(email.contains("@"), email)


def normalize_phone(text: Column | str) -> Column:
    """Return the digits of a phone number, or null if there are too few to identify anyone."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def _trim_and_lower(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def _or_default(text: Column, default: str) -> Column:
    return F.when(text != "", text).otherwise(default)
