"""Column-level and table-level facts shared by rules and metrics.

Both read the same two DataFrames, which keeps indicators consistent with their underlying issues. Spark prunes
any facts that a query does not use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.names import token_string
from crivo.functions.numbers import widen_count
from crivo.functions.text import COMMENT_PLACEHOLDERS, is_placeholder
from crivo.operators.catalog import TABLE_KEY
from crivo.operators.constraints import parse_constraints


def column_facts(catalog: DataFrame) -> DataFrame:
    """Return the catalog with derived columns shared by several rules."""
    return catalog.withColumns(
        {
            "words": token_string("column_name"),
            "enabled_constraints": F.filter(
                parse_constraints(), lambda constraint: constraint["enabled"]
            ),
        }
    )


def comment_missing(comment_col: str) -> Column:
    return is_placeholder(comment_col, COMMENT_PLACEHOLDERS)


def may_hold_nulls() -> Column:
    """Return whether a column is nullable and has no default that replaces nulls."""
    return F.col("nullable") & ~F.col("default_on_null")


def table_facts(catalog: DataFrame, table_key: Sequence[str] = TABLE_KEY) -> DataFrame:
    """Aggregate the catalog to one row per table.

    ``cells`` and ``null_cells`` use ``widen_count`` to stay exact even for extremely large statistics.
    """
    tables = catalog.groupBy(*table_key).agg(
        F.min("line_no").alias("line_no"),
        F.min_by("owner", "line_no").alias("owner"),
        F.min_by("data_type", "line_no").alias("first_data_type"),
        F.min_by(comment_missing("tab_comments"), "line_no").alias("undocumented"),
        F.count("*").alias("catalog_rows"),
        F.count_distinct("column_name").alias("column_count"),
        F.count_if("is_pk").alias("pk_columns"),
        F.count_if("is_unique").alias("unique_columns"),
        F.coalesce(F.max("num_rows"), F.lit(0)).alias("table_rows"),
        F.sum(
            widen_count(
                F.coalesce(F.when(may_hold_nulls(), F.col("num_nulls")), F.lit(0))
            )
        ).alias("null_cells"),
    )
    return tables.withColumn(
        "cells", widen_count("table_rows") * widen_count("column_count")
    )
