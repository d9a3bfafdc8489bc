"""Free-text cleaning and detection of missing-value placeholders."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace. Spark's built-in ``trim`` only removes the ASCII space.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# The same characters for use in a regex character class. Java tests a class range by range, which is up to eight
# times slower than one named class, so patterns throughout this package use named classes where possible.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c\x1d\x1e\x1f"
PADDING = f"[{SPACE_CLASS}]*+"

# Missing-value placeholders for table data, comments quoted as context, and audited comments, respectively.
VALUE_PLACEHOLDERS = ("", "nan", "null", "none")
CONTEXT_PLACEHOLDERS = ("", "nan", "<na>", "none", "null")
COMMENT_PLACEHOLDERS = ("", "nan", "<na>", "none", "null", "n/a", "na")

# The size of a SHA-256 digest.
DIGEST_BYTES = 32


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    value = F.col(text) if isinstance(text, str) else text
    # Fast path: most strings start and end with visible ASCII, and checking for that is far cheaper than trimming.
    last_byte = F.substring(value.cast("binary"), -1, 1).cast("string")
    is_trimmed = (F.least(value, last_byte) >= "!") & (
        F.greatest(value, last_byte) < "\x7f"
    )
    return F.when(is_trimmed, value).otherwise(F.btrim(value, F.lit(WHITESPACE)))


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def nullify_placeholders(
    text: Column | str, placeholders: tuple[str, ...] = VALUE_PLACEHOLDERS
) -> Column:
    """Return the stripped text, or null if it matches one of ``placeholders``, ignoring case."""
    stripped = strip(text)
    # Check the length first to avoid lowercasing long strings.
    exceeds_placeholder_length = F.octet_length(stripped) > max(map(len, placeholders))
    return F.when(
        exceeds_placeholder_length | ~F.lower(stripped).isin(*placeholders), stripped
    )


def is_placeholder(text: Column | str, literals: Iterable[str]) -> Column:
    """Check whether ``text`` is null or one of the placeholder ``literals``, ignoring padding and case."""
    return F.coalesce(
        F.rlike(
            text, F.lit(rf"(?i)\A{PADDING}{build_alternation(literals)}{PADDING}\z")
        ),
        F.lit(True),
    )


def build_alternation(literals: Iterable[str]) -> str:
    """Build a regex that matches any of ``literals``. If there are none, it never matches."""
    return "(?:" + ("|".join(map(re.escape, literals)) or "(?!)") + ")"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``, not just a substring or a single line."""
    return text.rlike(rf"\A(?:{pattern})\z")


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return text.rlike(r"\A" + build_alternation(prefixes))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace, including newlines, with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"[{SPACE_CLASS}]+", " "))


def ellipsize(text: Column | str, limit: int) -> Column:
    """Truncate ``text`` with a trailing ellipsis if it exceeds ``limit`` characters."""
    prefix = F.rtrim(F.substring(text, 1, limit - 3), F.lit(WHITESPACE))
    return F.coalesce(
        F.when(F.length(text) > limit, F.concat(prefix, F.lit("..."))), text
    )


def fingerprint(text: Column) -> Column:
    """Return an equality key of at most 32 bytes, to avoid shuffling long strings.

    Strings under 32 bytes are used as is, so they cannot collide with the 32-byte SHA-256 digest of a longer string.
    """
    return F.when(F.octet_length(text) < DIGEST_BYTES, text.cast("binary")).otherwise(
        F.unhex(F.sha2(text, 256))
    )
