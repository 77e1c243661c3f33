"""Parsing of the text fields a flow collector delivers.

Measured fields arrive as text. A field is *missing* when it is null or the
empty string; it is a *number* when, after trimming outer blanks, it is a
decimal with optional sign, fraction and exponent, or nan, or an optionally
signed inf / infinity, in any case. Anything else (blanks only, hex such
as ``0x1F``, ``n/a``) is *bad*. All checks are regular expressions and casts,
so they stay inside whole-stage code generation; ``try_cast`` keeps ANSI mode
from failing a job on a malformed value. The number check is one anchored
pattern that allows the outer blanks itself, so each field costs one regex
match per check rather than a blank-stripping replace and two matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number text as delivered, between optional outer blanks: either a decimal
# (optional sign, digits with optional fraction or a bare fraction, optional
# exponent), nan, or an optionally signed inf / infinity, in any case.
NUMBER_TEXT_PATTERN = (
    r"^\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|[+-]?(?:inf|infinity)))\s*\z"
)
# Flow start as the collector writes it: YYYY/MM/DD HH:MM:SS with an optional
# fraction of a second.
START_TIME_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_missing_text(c) -> Column:
    """Null or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_number_text(c) -> Column:
    """Text that parses as a number after trimming (never null)."""
    return F.coalesce(_col(c).rlike(NUMBER_TEXT_PATTERN), F.lit(False))


def is_bad_number(c) -> Column:
    """Neither missing nor a number: the value fails validation."""
    return ~is_missing_text(c) & ~is_number_text(c)


def parse_number(c) -> Column:
    """The double a valid text holds; null for missing or bad text. The cast ignores outer blanks itself."""
    return F.when(is_number_text(c), _col(c).try_cast("double"))


def number_or_zero(c) -> Column:
    """Missing and bad text read as 0.0, numbers as their value."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def parse_start_time(c) -> Column:
    """Collector start time text to ``timestamp_ntz``; null if malformed."""
    c = _col(c)
    return F.when(
        c.rlike(START_TIME_PATTERN),
        F.regexp_replace(c, "/", "-").try_cast("timestamp_ntz"),
    )


def is_valid_start_time(c) -> Column:
    """True when the start time text is present and parses."""
    return parse_start_time(c).isNotNull()
