"""Normalization and tokenization of schema, table and column names.

A name's *tokens* are its uppercased runs of ASCII letters and digits. Any other character is a delimiter.
"""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from crivo.functions.text import build_alternation, strip

# For up to this many tokens, substring searches are faster than a single regex.
_SMALL_TOKEN_COUNT = 3


def normalize_name(name: Column | str) -> Column:
    """Strip and uppercase a name for comparison across sources."""
    return F.upper(strip(name))


def sanitize_identifier(name: Column | str) -> Column:
    """Replace each run of non-word characters with an underscore, then trim leading and trailing underscores."""
    return F.btrim(F.regexp_replace(name, r"\W+", "_"), F.lit("_"))


def tokenize_name(name: Column | str, min_length: int = 1) -> Column:
    return F.regexp_extract_all(
        F.upper(name), F.lit(rf"\p{{Alnum}}{{{min_length},}}"), 0
    )


def token_string(name: Column | str) -> Column:
    """Return the tokens of ``name`` delimited and enclosed by underscores, e.g. ``_DAT_NASCIMENTO_``."""
    return F.regexp_replace(
        F.concat(F.lit("_"), F.upper(name), F.lit("_")), r"\P{Alnum}+", "_"
    )


def has_token(token_str: Column, tokens: Iterable[str]) -> Column:
    """Check whether a ``token_string`` contains any of ``tokens``. ``E_MAIL`` matches two adjacent tokens."""
    normalized = [_normalize_tokens(token) for token in tokens]
    if 0 < len(normalized) <= _SMALL_TOKEN_COUNT:
        return reduce(or_, (token_str.contains(f"_{token}_") for token in normalized))
    return token_str.rlike(f"_{build_alternation(normalized)}_")


def has_token_prefix(token_str: Column, prefixes: Iterable[str]) -> Column:
    """Check whether a ``token_string`` starts with one of ``prefixes`` followed by at least one more token."""
    return token_str.rlike(
        rf"\A_{build_alternation(map(_normalize_tokens, prefixes))}_."
    )


def strip_prefix(name: Column) -> Column:
    """Remove a leading three-character prefix and its underscore from ``name``."""
    return F.regexp_replace(name, r"\A[^_]{3}_", "")


def _normalize_tokens(text: str) -> str:
    return "_".join(re.findall("[A-Z0-9]+", text.upper()))
