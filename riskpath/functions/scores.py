"""Reading raw score text.

Scores are exported as text: usually an integer (``72``), sometimes ``72.0`` or padded with
spaces. ``?`` and the empty string mean missing, and a few values are junk (``absent``, ``7O``).
A score is a decimal number after trimming spaces: an optional sign, digits, and an optional
fractional part. Anything else is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-match pattern of a readable score after trimming spaces.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Texts that mean "no score" rather than "unreadable score".
MISSING_TEXTS = ("", "?")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_score(text: Column | str) -> Column:
    """The score as a double, or NULL when missing or unreadable."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def is_missing_score(text: Column | str) -> Column:
    """NULL, empty or ``?`` (never NULL itself)."""
    c = _col(text)
    return c.isNull() | F.trim(c).isin(*MISSING_TEXTS)


def is_junk_score(text: Column | str) -> Column:
    """Present, not a missing marker, and not a number (never NULL itself)."""
    c = _col(text)
    trimmed = F.trim(c)
    return F.coalesce(
        c.isNotNull() & ~trimmed.isin(*MISSING_TEXTS) & ~trimmed.rlike(DECIMAL_PATTERN),
        F.lit(False),
    )
