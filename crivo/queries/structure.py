"""Queries that describe the relationships and business context of the tax office's tables."""

from pyspark.sql import DataFrame, SparkSession

from crivo.operators import context, lineage, references
from crivo.operators.catalog import COLUMN_IDENTITY
from crivo.operators.references import with_references
from crivo.runtime.scratch import materialize
from crivo.sources.warehouse import Warehouse


def key_index(spark: SparkSession, folder: str) -> DataFrame:
    """Map each key column name to the tables in a schema that use it as a primary or unique key."""
    return references.key_index(Warehouse(spark, folder).catalog())


def inferred_references(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the table each column most likely references, whether or not a foreign key is declared."""
    referencing_columns = with_references(Warehouse(spark, folder).catalog()).filter(
        "referenced_table IS NOT NULL"
    )
    return referencing_columns.select(
        *COLUMN_IDENTITY,
        "is_fk",
        "referenced_table",
        "referenced_column",
        "shared_tokens"
    )


def reference_type_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key columns whose declared type or size differs from that of the referenced key."""
    return references.type_mismatches(Warehouse(spark, folder).catalog())


def related_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables referenced by each table's foreign keys."""
    return references.related_tables(
        with_references(Warehouse(spark, folder).catalog())
    )


def main_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most representative columns of each table."""
    return context.main_columns(Warehouse(spark, folder).catalog())


def table_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract up to 15 business keywords from each table's column names."""
    return context.table_keywords(Warehouse(spark, folder).catalog())


def table_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each table as log, detail, lookup, summary, link, transaction or master data."""
    return context.table_roles(Warehouse(spark, folder).catalog()).drop(
        "owner", "table_comment"
    )


def column_context(spark: SparkSession, folder: str) -> DataFrame:
    """Build each column's documentation context: full type, keys, reference, neighbouring columns and profile."""
    return context.column_context(with_references(Warehouse(spark, folder).catalog()))


def table_context(spark: SparkSession, folder: str) -> DataFrame:
    """Build each table's documentation context: role, keys, main columns, relationships, keywords and comments."""
    catalog_with_references = with_references(Warehouse(spark, folder).catalog())
    return context.table_context(
        materialize(catalog_with_references.select(*context.TABLE_CONTEXT_INPUTS))
    )


def table_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group each schema's tables into subject areas, the connected components of the reference graph."""
    return lineage.table_clusters(with_references(Warehouse(spark, folder).catalog()))


def table_dependency_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count each table's upstream dependencies and downstream dependents, following references transitively."""
    return lineage.dependency_reach(with_references(Warehouse(spark, folder).catalog()))
