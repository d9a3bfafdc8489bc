"""Infer the table a column references by matching key column names.

Data dictionaries rarely record foreign key targets, and many references are never declared. A column is assumed
to reference a table in the same schema that has a primary or unique key column with the same name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.functions.data_types import format_data_type
from crivo.functions.names import tokenize_name
from crivo.operators.catalog import COLUMN_IDENTITY, TABLE_KEY
from crivo.runtime.skew import (
    lookup_join,
    with_group_row_numbers,
    collect_sorted,
    top_n_per_group,
)

_KEY_NAME = ("schema_name", "key_name")


def key_index(catalog: DataFrame) -> DataFrame:
    """List the tables that use each column name as a primary or unique key, numbered in order of appearance."""
    keys = _key_tables(catalog).drop("key_type")
    return with_group_row_numbers(
        keys, _KEY_NAME, "first_line", position="pos", total="table_count"
    )


def with_references(catalog: DataFrame) -> DataFrame:
    """Add ``referenced_table``, ``referenced_column`` and ``shared_tokens``; null where no other table has the key.

    The target is the table whose name shares the most tokens with the column name, with ties broken by catalog order.
    The ranking is independent of the referencing table, except that self-references are excluded. Keeping the top two
    candidates per name is therefore enough, and avoids a quadratic join on common key names such as ID.
    """
    shared_tokens = F.size(
        F.array_intersect(tokenize_name("key_name"), tokenize_name("key_table"))
    )
    candidates = _key_tables(catalog).withColumn("shared_tokens", shared_tokens)
    top_candidates = top_n_per_group(
        candidates, _KEY_NAME, [F.desc("shared_tokens"), "first_line"], 2
    )
    targets = top_candidates.groupBy(*_KEY_NAME).agg(
        collect_sorted(F.struct("key_table", "key_name", "shared_tokens"), "pos").alias(
            "targets"
        )
    )

    joined = lookup_join(
        catalog.withColumn("key_name", F.upper("column_name")), targets, _KEY_NAME
    )
    is_self_reference = F.get("targets", 0)["key_table"] == F.upper("table_name")
    target = F.get("targets", is_self_reference.cast("int"))
    return joined.withColumns(
        {
            "referenced_table": target["key_table"],
            "referenced_column": target["key_name"],
            "shared_tokens": target["shared_tokens"],
        }
    ).drop("key_name", "targets")


def related_tables(references: DataFrame) -> DataFrame:
    """List each table's distinct foreign key target tables in column order, given ``with_references`` output."""
    is_fk = F.col("is_fk")
    target_counts = references.groupBy(
        *TABLE_KEY, F.when(is_fk, F.col("referenced_table")).alias("target")
    ).agg(F.min("line_no").alias("first_line"), F.count_if(is_fk).alias("fk_columns"))
    return target_counts.groupBy(*TABLE_KEY).agg(
        collect_sorted(F.col("target"), "first_line").alias("related_tables"),
        F.sum("fk_columns").alias("fk_columns"),
        F.sum(F.when(F.isnull("target"), F.col("fk_columns")).otherwise(0)).alias(
            "unresolved_columns"
        ),
    )


def foreign_key_links(references: DataFrame) -> DataFrame:
    """Return distinct (table, ``referenced_table``) pairs from ``with_references``, each with its first ``line_no``."""
    resolved_fks = references.filter(F.col("is_fk") & F.isnotnull("referenced_table"))
    return resolved_fks.groupBy(*TABLE_KEY, "referenced_table").agg(
        F.min("line_no").alias("line_no")
    )


def type_mismatches(catalog: DataFrame) -> DataFrame:
    """Find foreign key columns whose declared type or size differs from that of the referenced key.

    Mismatches cause joins to cast implicitly and skip indexes, and the narrower column cannot hold every key value.
    """
    join_key = ["schema_name", "referenced_column", "referenced_table"]
    parent_keys = (
        _key_tables(catalog)
        .select(*_KEY_NAME, "key_table", "key_type")
        .toDF(*join_key, "referenced_type")
    )
    foreign_keys = (
        with_references(catalog)
        .filter("is_fk")
        .withColumn("declared_type", format_data_type())
    )
    mismatches = lookup_join(foreign_keys, parent_keys, join_key, "inner").filter(
        "declared_type != referenced_type"
    )
    return mismatches.select(
        *COLUMN_IDENTITY, "declared_type", "referenced_table", "referenced_type"
    )


def _key_tables(catalog: DataFrame) -> DataFrame:
    keys = catalog.filter(
        "(is_pk OR is_unique) AND table_name != '' AND column_name != ''"
    )
    name_cols = F.upper("column_name").alias("key_name"), F.upper("table_name").alias(
        "key_table"
    )
    return keys.groupBy("schema_name", *name_cols).agg(
        F.min("line_no").alias("first_line"),
        F.min_by(format_data_type(), "line_no").alias("key_type"),
    )
