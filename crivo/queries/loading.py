"""Queries that load and normalize data dictionaries and samples."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.operators import catalog, constraints
from crivo.operators.candidates import annotate_catalog, rule_candidates, scan_targets
from crivo.plans.catalog_refresh import StoredCatalog
from crivo.plans.model_audit import record_rejected_files
from crivo.queries.tax_office import UNUSED_COLUMNS
from crivo.runtime.frames import union_all
from crivo.runtime.scratch import new_scratch_path
from crivo.sinks.reports import Report
from crivo.sources.csv_trees import describe_files, is_csv, read_tree_from_table
from crivo.sources.dictionaries import DictionaryFiles
from crivo.sources.sample_files import SampleFiles
from crivo.sources.samples import FetchedRows
from crivo.sources.warehouse import Warehouse


def catalog_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the raw data dictionary export into the typed catalog used by all audits."""
    return Warehouse(spark, folder).catalog()


def exclude_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Filter views, backups and temporary tables out of the catalog using the tax office's exclusion patterns."""
    warehouse = Warehouse(spark, folder)
    filtered_catalog = catalog.exclude_tables(
        warehouse.catalog(), warehouse.exclusions()
    )
    return filtered_catalog.select(
        "line_no", "schema_name", "owner", "table_name", "column_name"
    )


def constraint_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per column and constraint, with the constraint's name, type and state."""
    return constraints.constraint_list(Warehouse(spark, folder).catalog())


def csv_dialect_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the encoding, delimiter, header and record count of each branch office CSV file."""
    return union_all(
        describe_files(read_tree_from_table(files.filter(is_csv()))).select(
            F.lit(name).alias("source"), "*"
        )
        for name, files in Warehouse(spark, folder)
        .tables("dictionary_files", "sample_files")
        .items()
    )


def catalog_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each data dictionary file, with the rejection reason if any."""
    return (
        DictionaryFiles(Warehouse(spark, folder).table("dictionary_files"))
        .load(spark)
        .files
    )


def catalog_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all accepted per-schema data dictionaries into one typed catalog, regardless of CSV dialect or layout."""
    lines = (
        DictionaryFiles(Warehouse(spark, folder).table("dictionary_files"))
        .load(spark)
        .lines
    )
    return catalog.cast_lines(lines.drop(catalog.EXTRAS))


def catalog_extra_columns(
    spark: SparkSession, folder: str, drop_columns: Iterable[str] = UNUSED_COLUMNS
) -> DataFrame:
    """Return each row of the per-schema data dictionaries with any extra fields from its source file."""
    lines = (
        DictionaryFiles(Warehouse(spark, folder).table("dictionary_files"))
        .load(spark)
        .lines
    )
    return catalog.cast_lines(lines, drop_columns).select(
        *catalog.COLUMN_IDENTITY, catalog.EXTRAS
    )


def sample_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every cell of the sample files as a string. Files that yield no cells are recorded with a rejection reason."""
    samples = SampleFiles.from_table(Warehouse(spark, folder).table("sample_files"))
    record_rejected_files(
        Report(spark, new_scratch_path(spark, "sample-load")),
        "rejected_sample_files",
        samples.files,
    )
    return samples.cells().toDF(
        "schema_name", "table_name", "record_no", "column_name", "cell_text"
    )


def limited_sample_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the input for a quick audit: the first 1,000 rows of each scan target, pruned to the required columns."""
    warehouse = Warehouse(spark, folder)
    targets = scan_targets(rule_candidates(annotate_catalog(warehouse.catalog())))
    return (
        FetchedRows(warehouse.table("sample_rows"))
        .first_rows(targets)
        .drop("fetched_at")
    )


def catalog_refresh_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incremental per-table exports into a stored catalog of the full export and return the result."""
    warehouse = Warehouse(spark, folder)
    stored_catalog = StoredCatalog(spark, new_scratch_path(spark, "catalog"))
    stored_catalog.reset(warehouse.catalog())
    stored_catalog.merge(warehouse.table("dictionary_updates"))
    merged_catalog = stored_catalog.read()
    leading_columns = ("line_no", "schema_name", "exported_at")
    return merged_catalog.select(
        *leading_columns, *merged_catalog.drop(*leading_columns).columns
    )
