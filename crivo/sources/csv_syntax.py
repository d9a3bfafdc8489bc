"""Column expressions for parsing CSV with per-file dialect detection.

Spark's CSV reader applies one dialect and header to all files, and silently repairs malformed ones. Exports from
different offices vary in both, so the encoding, delimiter and header are stored as regular columns here.

Records end with LF or CRLF, and empty lines are skipped. A field that starts with a double quote may contain
delimiters, line breaks and escaped (doubled) quotes; anywhere else a quote is a literal character.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crivo.functions.choices import translate
from crivo.functions.names import normalize_name
from crivo.functions.text import or_empty

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", ";", "\t", "|")

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# cp1252 differs from latin1 only in these 32 bytes, and leaves five of them undefined.
_CP1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") for code in range(0x80, 0xA0)
}
_UNDEFINED_IN_CP1252 = "".join(
    byte for byte, character in _CP1252.items() if not character
)
_REDEFINED_IN_CP1252 = "".join(byte for byte, character in _CP1252.items() if character)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_END_OF_RECORD = r"(?:\r?\n|\z)"


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def is_cp1252(content: Column) -> Column:
    return ~F.decode(content, "ISO-8859-1").rlike(f"[{_UNDEFINED_IN_CP1252}]")


def encoding_name(valid_utf8: Column, valid_cp1252: Column) -> Column:
    return F.when(valid_utf8, "utf-8").when(valid_cp1252, "cp1252").otherwise("latin1")


def decode(content: Column, encoding: Column) -> Column:
    latin1 = F.decode(content, "ISO-8859-1")
    return (
        F.when(encoding == "utf-8", content.cast("string"))
        .when(
            encoding == "cp1252",
            F.translate(latin1, _REDEFINED_IN_CP1252, "".join(_CP1252.values())),
        )
        .otherwise(latin1)
    )


def extract_first_line(content: Column) -> Column:
    """Return the bytes before the first line feed, or all bytes if there is none."""
    return F.substring_index(content.cast("string"), "\n", 1).cast("binary")


def count_delimiters(line: Column) -> list[Column]:
    """Count the occurrences of each of the ``DELIMITERS`` in a binary value."""
    text = F.decode(line, "ISO-8859-1")
    return [
        F.octet_length(line) - F.length(F.replace(text, F.lit(delimiter)))
        for delimiter in DELIMITERS
    ]


def most_frequent_delimiter(counts: Iterable[Column]) -> Column:
    counts_array = F.array(*counts)
    return F.element_at(
        F.lit(list(DELIMITERS)),
        F.array_position(counts_array, F.array_max(counts_array)).cast("int"),
    )


def detect_delimiter(content: Column) -> Column:
    """Return the most frequent delimiter in the first line."""
    return most_frequent_delimiter(count_delimiters(extract_first_line(content)))


def records(text: Column | str) -> Column:
    """Split text into raw CSV records, using the row's ``delimiter`` column."""
    return F.regexp_extract_all(text, _pattern_for_delimiter(_record), 0)


def split_raw_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    pattern = _pattern_for_delimiter(
        lambda delimiter: f"[{delimiter}]({_field_pattern(delimiter)})"
    )
    # Fast path: without quotes every delimiter ends a field, and splitting is far cheaper than regex extraction.
    fast_path = F.when(
        ~F.contains(record, F.lit('"')),
        F.split(record, _pattern_for_delimiter(re.escape)),
    )
    return fast_path.otherwise(
        F.regexp_extract_all(F.concat("delimiter", record), pattern, 1)
    )


def unquote_field(raw: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields become null, even if quoted."""
    quoted_text, suffix = (
        F.regexp_extract(raw, f'(?s)"({_QUOTED_TEXT})"?(.*)', group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    within_quotes = F.substring_index(F.substring_index(raw, '"', 2), '"', -1)
    return (
        F.when(raw.isin("", '""'), None)
        .when(~raw.startswith('"'), raw)
        .when(
            raw.endswith('"')
            & (F.octet_length(within_quotes) == F.octet_length(raw) - 2),
            within_quotes,
        )
        .otherwise(unquoted)
    )


def parse_header(text: Column | str) -> Column:
    """Return the first record's fields, trimmed and uppercased, or an empty array if there are no records."""
    first_record = F.regexp_substr(text, _pattern_for_delimiter(_record))
    return F.coalesce(
        F.transform(
            split_raw_fields(first_record),
            lambda raw: or_empty(normalize_name(unquote_field(raw))),
        ),
        F.array(),
    )


def is_well_formed(text: Column | str, max_fields: Column | None = None) -> Column:
    """Check that every quoted field is closed and that no record exceeds ``max_fields``, if given."""
    quantifier = (
        F.lit("*")
        if max_fields is None
        else F.format_string("{0,%d}", F.greatest(max_fields - 1, F.lit(0)))
    )
    record_pattern = F.concat(
        _pattern_for_delimiter(_closed_fields_pattern),
        quantifier,
        F.lit(f"+{_END_OF_RECORD}"),
    )
    return F.rlike(text, F.concat(F.lit(r"\A(?:"), record_pattern, F.lit(r")*+\z")))


def trailing_partial_record(text: Column) -> Column:
    """Return the text after the last record terminator, or the whole text if there is none."""
    return F.regexp_replace(
        text,
        _pattern_for_delimiter(
            lambda delimiter: rf"\A(?:{_closed_fields_pattern(delimiter)}*+\r?\n)++"
        ),
        "",
    )


def _pattern_for_delimiter(build_pattern: Callable[[str], str]) -> Column:
    return translate(
        "delimiter", {delimiter: build_pattern(delimiter) for delimiter in DELIMITERS}
    )


def _unquoted_text_pattern(delimiter: str) -> str:
    return rf"(?:[^{delimiter}\r\n]++|\r(?!\n))*+"


def _closed_fields_pattern(delimiter: str) -> str:
    """Build a regex for fields with no unclosed quotes. The caller appends the quantifier for the subsequent fields."""
    closed_field = f'(?:"{_QUOTED_TEXT}"|(?!")){_unquoted_text_pattern(delimiter)}'
    return f"{closed_field}(?:[{delimiter}]{closed_field})"


def _field_pattern(delimiter: str) -> str:
    return f'(?:"{_QUOTED_TEXT}"?)?+{_unquoted_text_pattern(delimiter)}'


def _record(delimiter: str) -> str:
    return f"(?!{_END_OF_RECORD}){_field_pattern(delimiter)}(?:[{delimiter}]{_field_pattern(delimiter)})*+"
