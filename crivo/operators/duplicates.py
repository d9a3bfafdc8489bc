"""Entity resolution: find distinct rows that likely represent the same person or company."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.data_types import as_text
from crivo.functions.text import strip
from crivo.operators.conformity import ColumnCheck, validate_columns
from crivo.operators.graphs import connected_components
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import lookup_join


def duplicate_groups(
    df: DataFrame, key: str, identifiers: Sequence[ColumnCheck]
) -> DataFrame:
    """Return the keys of rows transitively linked by shared valid identifiers, with ``group_id`` and ``group_size``.

    Tax IDs are compared without formatting, and other identifiers case-insensitively. Each row is linked only to the
    smallest ``key`` with the same value, so the edge count grows linearly with the number of rows sharing a value.
    """

    def normalize_identifier(index: int, check: ColumnCheck) -> Column:
        text = as_text(df.schema[check.column])
        document = check.format.document
        normalized = document.clean(text) if document else F.lower(strip(text))
        return F.when(
            F.col("verdicts")[index],
            F.concat(F.lit(f"{check.format.tag}:"), normalized),
        )

    match_keys = F.array(
        *[normalize_identifier(index, check) for index, check in enumerate(identifiers)]
    )
    validated = validate_columns(df, identifiers).select(
        F.col(key).alias("source"), match_keys.alias("held")
    )
    row_identifiers = materialize(
        validated.select("source", F.explode_outer("held").alias("identifier")).dropna()
    )
    shared_identifiers = (
        row_identifiers.groupBy("identifier")
        .agg(F.min("source").alias("target"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    groups = connected_components(
        lookup_join(row_identifiers, shared_identifiers, ["identifier"], "inner")
    )
    return groups.select(
        F.col("node").alias(key),
        F.col("component").alias("group_id"),
        F.col("component_size").alias("group_size"),
    )
