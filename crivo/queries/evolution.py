"""Queries for planning schema changes and tracking schema evolution at the tax office."""

from pyspark.sql import DataFrame, SparkSession

from crivo.operators import discovery, history, type_changes
from crivo.operators.changes import cast_updates
from crivo.plans import model_audit
from crivo.queries import tax_office
from crivo.queries.loading import catalog_refresh_merge
from crivo.runtime.scratch import materialize
from crivo.sinks.reports import Report
from crivo.sources.samples import FetchedRows
from crivo.sources.warehouse import Warehouse


def indicator_trend(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return the run-over-run change in each schema's indicators.

    Reads the design audit reports in ``output_folder`` if provided, otherwise the ``indicator_reports`` archive.
    """
    if output_folder is None:
        return history.indicator_trend(
            Warehouse(spark, folder).table("indicator_reports")
        )
    reports = Report(spark, f"{output_folder}/{model_audit.REPORT_FOLDER}")
    return history.indicator_trend(reports.read_all_runs(model_audit.INDICATORS))


def column_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each column was added, changed or dropped, across the full and incremental exports."""
    warehouse = Warehouse(spark, folder)
    return history.column_history(
        warehouse.catalog(), cast_updates(warehouse.table("dictionary_updates"))
    )


def table_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find current tables with near-identical columns, such as backups, and flag those matching an exclusion pattern."""
    current_columns = catalog_refresh_merge(spark, folder).select(
        "schema_name", "owner", "table_name", "column_name"
    )
    return discovery.find_similar_tables(
        materialize(current_columns), Warehouse(spark, folder).exclusions()
    )


def suggest_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest one- and two-column candidate keys for tables without a primary key, based on their sample rows."""
    warehouse = Warehouse(spark, folder)
    return discovery.find_candidate_keys(
        warehouse.catalog(), FetchedRows(warehouse.table("sample_rows"))
    )


def type_change_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """For each column with the wrong type or size, find sample values that would not fit its conventional type."""
    warehouse = Warehouse(spark, folder)
    return type_changes.type_change_blockers(
        warehouse.catalog(), FetchedRows(warehouse.table("sample_rows"))
    )


def discovered_references(spark: SparkSession, folder: str) -> DataFrame:
    """Infer likely foreign keys among the uncataloged tables from their values alone."""
    tables = Warehouse(spark, folder).tables(*tax_office.UNCATALOGED_TABLES)
    return discovery.discover_references(tables, tax_office.get_primary_keys(tables))
