"""Families of declared column types, and string conversion for stored Spark values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from crivo.functions.text import build_alternation, is_full_match

# Type names as they appear in a data dictionary. Family membership requires a full match.
TEXT = (
    "CHAR",
    "NCHAR",
    "VARCHAR",
    "VARCHAR2",
    "NVARCHAR",
    "NVARCHAR2",
    "CLOB",
    "TEXT",
    "LONG",
)
SIZED_TEXT = ("CHAR", "NCHAR", "VARCHAR2", "NVARCHAR2")
LARGE_TEXT = ("CLOB", "TEXT", "LONG")
LENGTH_REQUIRED = ("CHAR", "NCHAR", "VARCHAR2", "NVARCHAR2", "RAW")
DATE = (
    "DATE",
    "DATETIME",
    "TIMESTAMP",
    "TIMESTAMP WITH TIME ZONE",
    "TIMESTAMP WITH LOCAL TIME ZONE",
)
NUMERIC = (
    "NUMBER",
    "INTEGER",
    "INT",
    "SMALLINT",
    "BIGINT",
    "FLOAT",
    "DECIMAL",
    "NUMERIC",
    "BINARY_FLOAT",
    "BINARY_DOUBLE",
)


def has_data_type(*type_names: str) -> Column:
    """Check whether a catalog row's ``data_type`` is in ``type_names``, ignoring case."""
    return is_full_match(F.upper("data_type"), build_alternation(type_names))


def format_data_type() -> Column:
    """Format a catalog row's type in uppercase, with length and scale where applicable, e.g. ``NUMBER(15,2)``."""
    type_name = F.upper("data_type")

    def with_type_params(*param_cols: str) -> Column:
        return F.concat(
            type_name, F.lit("("), F.concat_ws(",", *param_cols), F.lit(")")
        )

    return (
        F.when(F.isnull("data_length"), type_name)
        .when(has_data_type("NUMBER"), with_type_params("data_length", "data_scale"))
        .when(has_data_type(*SIZED_TEXT), with_type_params("data_length"))
        .otherwise(type_name)
    )


def stored_column(field: StructField) -> Column:
    """Return the column for ``field``, quoting its name to handle dots and backticks."""
    return F.col("`" + field.name.replace("`", "``") + "`")


def as_text(field: StructField) -> Column:
    """Cast a stored column to string for validation. Timestamps at midnight are formatted as dates."""
    value = stored_column(field)
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        date = value.cast("date")
        timestamp_str = F.substring_index(value.cast("string"), ".", 1)
        return F.when(
            value == date.cast(field.dataType), date.cast("string")
        ).otherwise(timestamp_str)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        # A plain cast would render an 11-digit ID in scientific notation.
        float_str = value.cast("string")
        decimal_str = F.regexp_replace(
            float_str.try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", ""
        )
        return F.coalesce(decimal_str, float_str)
    return value.cast("string")
