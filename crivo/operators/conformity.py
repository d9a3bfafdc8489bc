"""Measure format conformity: the percentage of a column's values that match the expected format.

Nulls and placeholders are not *evaluable*: they count as neither valid nor invalid.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.choices import first_match
from crivo.functions.data_types import as_text
from crivo.functions.documents import TaxIdType
from crivo.functions.formats import STANDARD_FORMATS, ValueFormat, infer_format_tag
from crivo.functions.names import has_token, token_string
from crivo.functions.numbers import percent_valid
from crivo.functions.text import is_full_match, nullify_placeholders
from crivo.runtime.frames import isolate_codegen


class ColumnCheck(NamedTuple):
    column: str
    format: ValueFormat


def validate_columns(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Add ``verdicts``, an array of validity flags in check order, with null for values that are not evaluable."""
    value_cols = {
        f"_value_{i}": nullify_placeholders(as_text(df.schema[check.column]))
        for i, check in enumerate(checks)
    }
    tax_id_types = {
        i: check.format.document
        for i, check in enumerate(checks)
        if check.format.document
    }
    cleaned_cols = {
        f"_cleaned_{i}": tax_id_type.clean(f"_value_{i}")
        for i, tax_id_type in tax_id_types.items()
    }
    packed_cols = {
        f"_packed_{i}": tax_id_type.pack(f"_cleaned_{i}")
        for i, tax_id_type in tax_id_types.items()
    }
    validity_flags = [
        isolate_codegen(
            _is_valid(check.format, f"_value_{i}", f"_cleaned_{i}", f"_packed_{i}")
        )
        for i, check in enumerate(checks)
    ]
    staged = (
        df.withColumns(value_cols).withColumns(cleaned_cols).withColumns(packed_cols)
    )
    return staged.withColumn("verdicts", F.array(*validity_flags)).drop(
        *value_cols, *cleaned_cols, *packed_cols
    )


def validate_by_tag(
    values: DataFrame,
    formats: Sequence[ValueFormat] = STANDARD_FORMATS,
    own_pattern: Column | None = None,
) -> DataFrame:
    """Add a ``valid`` flag to rows that have a trimmed ``value`` and a ``semantic_tag`` identifying its format.

    ``own_pattern`` is an optional per-row regex that overrides the pattern of any format without check digits.
    """
    tag = F.col("semantic_tag")
    tax_id_formats = [spec for spec in formats if spec.document]
    cleaned = first_match(
        (tag == spec.tag, spec.document.clean("value")) for spec in tax_id_formats
    )
    packed = first_match(
        ((tag == spec.tag, spec.document.pack("_cleaned")) for spec in tax_id_formats),
        otherwise=0,
    )

    def uses_format(spec: ValueFormat) -> Column:
        return (
            tag == spec.tag
            if spec.document or own_pattern is None
            else own_pattern == spec.pattern
        )

    # Known patterns are literals in the query plan and are compiled once. Other patterns are compiled per value.
    ordered_formats = sorted(formats, key=lambda spec: spec.document is None)
    cases = [
        (uses_format(spec), _is_valid(spec, "value", "_cleaned", "_packed"))
        for spec in ordered_formats
    ]
    fallback = (
        None
        if own_pattern is None
        else F.rlike("value", F.concat(F.lit(r"\A(?:"), own_pattern, F.lit(r")\z")))
    )
    staged = values.withColumn("_cleaned", cleaned).withColumn("_packed", packed)
    return staged.withColumn(
        "valid", isolate_codegen(first_match(cases, fallback))
    ).drop("_cleaned", "_packed")


def validate_by_name(
    cells: DataFrame, formats: Sequence[ValueFormat] = STANDARD_FORMATS
) -> DataFrame:
    """Return the cells whose format can be inferred from ``column_key``, with ``semantic_tag`` and ``valid`` added."""
    name_tokens = token_string("column_key")
    tagged = (
        cells.filter(
            has_token(
                name_tokens, [token for spec in formats for token in spec.name_tokens]
            )
        )
        .withColumn("words", name_tokens)
        .withColumns(
            {
                "semantic_tag": infer_format_tag(F.col("words"), formats),
                "value": nullify_placeholders("cell_text"),
            }
        )
    )
    return validate_by_tag(tagged.drop("words"), formats)


def verdict_counts(is_valid: Column) -> list[Column]:
    """Return aggregate expressions that count evaluable and valid values."""
    return [
        F.count(is_valid).alias("evaluated_rows"),
        F.count_if(is_valid).alias("valid_rows"),
    ]


def with_score(counts: DataFrame) -> DataFrame:
    """Add ``invalid_rows`` and ``score`` (percent valid) to the ``verdict_counts`` aggregates."""
    invalid_count = F.col("evaluated_rows") - F.col("valid_rows")
    return counts.withColumns(
        {
            "invalid_rows": invalid_count,
            "score": percent_valid(invalid_count, "evaluated_rows"),
        }
    )


def measure_conformity(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Return one row of conformity metrics per check, in a single pass over only the checked columns."""
    results = [
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.format.tag).alias("semantic_tag"),
            F.count("*").alias("table_rows"),
            *verdict_counts(F.col("verdicts")[i]),
        )
        for i, check in enumerate(checks)
    ]
    return with_score(
        validate_columns(df, checks)
        .agg(F.array(*results).alias("results"))
        .select(F.inline_outer("results"))
    )


def measure_conformity_by_name(
    cells: DataFrame, formats: Sequence[ValueFormat] = STANDARD_FORMATS
) -> DataFrame:
    """Return conformity metrics for each column whose name implies a format, across all tables in ``cells``."""
    grouped = validate_by_name(cells, formats).groupBy(
        "scope", "table_key", "column_key", "semantic_tag"
    )
    return with_score(grouped.agg(*verdict_counts(F.col("valid"))))


def random_sample(df: DataFrame, size: int = 1000, seed: int = 0) -> DataFrame:
    """Return a uniform random sample of exactly ``size`` rows, or all rows if there are fewer.

    Selects the rows with the smallest random keys, prefiltering during the scan. The threshold has a margin of ten
    standard deviations, so the probability of keeping too few rows is less than 1 in 10**20.
    """
    oversample_size = size + 10 * math.sqrt(size) + 100
    oversampled = df.withColumn("_draw", F.rand(seed)).filter(
        F.col("_draw") < oversample_size / max(df.count(), 1)
    )
    return oversampled.orderBy("_draw").limit(size).drop("_draw")


def with_check_digits(df: DataFrame, column: str, tax_id_type: TaxIdType) -> DataFrame:
    """Add the ``cleaned`` ID, the ``check_digits`` computed from its base and, for full-length IDs, ``digits_match``."""
    length = F.length("cleaned")
    expected_digits = F.lpad(tax_id_type.check_digits("_packed").cast("string"), 2, "0")
    return (
        df.withColumn("cleaned", tax_id_type.clean(as_text(df.schema[column])))
        .withColumn("_packed", tax_id_type.pack("cleaned"))
        .withColumn(
            "check_digits",
            F.when(
                length.isin(tax_id_type.base_length, tax_id_type.length),
                expected_digits,
            ),
        )
        .withColumn(
            "digits_match",
            F.when(length == tax_id_type.length, F.endswith("cleaned", "check_digits")),
        )
        .drop("_packed")
    )


def _is_valid(
    spec: ValueFormat, value_col: str, cleaned_col: str, packed_col: str
) -> Column:
    if spec.document:
        return F.when(
            F.isnotnull(value_col), spec.document.is_valid(cleaned_col, packed_col)
        )
    return is_full_match(F.col(value_col), spec.pattern)
