"""A column's constraints, which a dictionary lists as text: ``NAME (PRIMARY KEY, ENABLED); NAME (...)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.choices import first_match
from crivo.functions.text import PADDING, SPACE_CLASS
from crivo.operators.catalog import COLUMN_IDENTITY, KEY_FLAGS

# Matches a complete semicolon-delimited entry: a name followed by details in one pair of parentheses.
_ENTRY = (
    rf"(?:\A|;){PADDING}([^{SPACE_CLASS}(;]++){PADDING}\(([^);]*+)\){PADDING}(?=;|\z)"
)


def parse_constraints(text: Column | str = "constraints") -> Column:
    """Parse a constraint list into structs of name, type and enabled flag, skipping malformed entries."""

    def parse_entry(name: Column, details: Column) -> Column:
        details = F.upper(details)
        return F.struct(
            name.alias("constraint_name"),
            first_match(
                (details.contains(key_type), key_type)
                for key_type in KEY_FLAGS.values()
            ).alias("constraint_type"),
            (details.contains("ENABLED") & ~details.contains("DISABLED")).alias(
                "enabled"
            ),
        )

    names, details = (
        F.regexp_extract_all(text, F.lit(_ENTRY), group) for group in (1, 2)
    )
    return F.zip_with(names, details, parse_entry)


def constraint_list(catalog: DataFrame) -> DataFrame:
    """Explode each catalog row into one row per parsed constraint, with a 1-based ``pos``."""
    entries = catalog.select(
        *COLUMN_IDENTITY, F.posexplode(parse_constraints()).alias("index", "entry")
    )
    return entries.select(
        *COLUMN_IDENTITY, (F.col("index") + 1).alias("pos"), "entry.*"
    )
