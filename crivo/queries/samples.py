"""Queries that derive data quality checks from the data dictionary and run them on each table's sample rows."""

from pyspark.sql import DataFrame, SparkSession

from crivo.operators import candidates, checks, scorecards
from crivo.operators.candidates import (
    FORMAT_METRIC,
    REDUNDANCY_METRIC,
    annotate_catalog,
)
from crivo.operators.catalog import COLUMN_IDENTITY, exclude_tables
from crivo.operators.conformity import measure_conformity_by_name
from crivo.operators.issues import design_issues
from crivo.operators.learning import learn_semantic_tags
from crivo.operators.measures import indicators, schema_totals
from crivo.queries.tax_office import SITE_FORMATS
from crivo.runtime.scratch import materialize, new_scratch_path
from crivo.sinks.reports import Report
from crivo.sources.samples import FetchedRows
from crivo.sources.warehouse import Warehouse


def annotated_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog with each column's null percentage and candidate checks."""
    return annotate_catalog(Warehouse(spark, folder).catalog())


def format_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected format of each column whose name and type imply one."""
    candidate_checks = candidates.rule_candidates(
        annotated_catalog(spark, folder), [FORMAT_METRIC]
    )
    return candidate_checks.select(
        *COLUMN_IDENTITY, "semantic_tag", "rule_type", "priority", "expected_format"
    )


def redundancy_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the descriptive columns to check for duplicates, and whether each requires a table scan."""
    candidate_checks = candidates.rule_candidates(
        annotated_catalog(spark, folder), [REDUNDANCY_METRIC]
    )
    return candidate_checks.select(*COLUMN_IDENTITY, "calculation_method")


def rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all candidate data quality checks, one row per column and metric."""
    return candidates.rule_candidates(annotated_catalog(spark, folder)).drop(
        "description"
    )


def scan_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables to scan, each with its required columns and sampling query."""
    return candidates.scan_targets(rule_candidates(spark, folder))


def redundancy_from_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute duplication and uniqueness metrics from data dictionary statistics, without scanning any table."""
    metrics = checks.redundancy_from_statistics(rule_candidates(spark, folder))
    return metrics.select(
        *COLUMN_IDENTITY,
        "metric",
        "evaluated_rows",
        "valid_rows",
        "invalid_rows",
        "score",
        "status"
    )


def candidate_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each candidate check can run or lacks a sample, a column or usable values."""
    availability = checks.with_availability(
        rule_candidates(spark, folder), _load_fetched_rows(spark, folder)
    )
    return availability.select(
        *COLUMN_IDENTITY, "metric", "fetched_rows", "evaluated_rows", "availability"
    )


def sample_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per schema, the proportion of candidate checks that can run on the samples and why the rest cannot."""
    return scorecards.sample_coverage(candidate_availability(spark, folder))


def invalid_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid value count and first five examples for each sampled column that fails its format check."""
    candidate_checks = candidates.rule_candidates(
        annotated_catalog(spark, folder), [FORMAT_METRIC]
    )
    failed_checks = checks.run_checks(
        candidate_checks, _load_fetched_rows(spark, folder)
    ).filter("invalid_rows > 0")
    return failed_checks.select(
        *COLUMN_IDENTITY, "semantic_tag", "evaluated_rows", "invalid_rows", "examples"
    )


def approx_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate duplication in the sampled columns that require a scan, for when exact counts are too expensive."""
    estimates = checks.estimate_redundancy(
        rule_candidates(spark, folder), _load_fetched_rows(spark, folder)
    )
    return estimates.select(
        *COLUMN_IDENTITY, "evaluated_rows", "approx_distinct", "approx_score"
    )


def custom_pattern_conformity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure conformity of all sampled license plates, state codes and protocol numbers to the tax office's formats."""
    metrics = measure_conformity_by_name(
        _load_fetched_rows(spark, folder).cells(), SITE_FORMATS
    )
    return metrics.withColumnsRenamed(
        {"scope": "owner", "table_key": "table_name", "column_key": "column_name"}
    )


def learned_semantic_tags(
    spark: SparkSession, folder: str, report_folder: str | None = None
) -> DataFrame:
    """Compare each sampled column's value-based and name-based semantic tags, e.g. to detect unlabeled tax IDs.

    Writes the ``held_out_accuracy`` table to ``report_folder``, which defaults to a new shared scratch folder.
    """
    result = learn_semantic_tags(_load_fetched_rows(spark, folder))
    Report(spark, report_folder or new_scratch_path(spark, "tags")).write_notes(
        "held_out_accuracy", result.evaluation
    )
    return result.predictions


def schema_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Combine design indicators and data quality results into a scorecard by schema and quality dimension."""
    warehouse = Warehouse(spark, folder)
    catalog = exclude_tables(warehouse.catalog(), warehouse.exclusions())
    results = checks.run_checks(
        candidates.rule_candidates(annotate_catalog(catalog)),
        _load_fetched_rows(spark, folder),
    )
    return scorecards.schema_scorecard(
        indicators(schema_totals(catalog)), checks.data_metrics(results)
    )


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the inputs (tables, columns, candidates, samples) and output rows of both audits per schema."""
    warehouse = Warehouse(spark, folder)
    fetched_rows = _load_fetched_rows(spark, folder)
    catalog = materialize(
        annotate_catalog(exclude_tables(warehouse.catalog(), warehouse.exclusions()))
    )
    metrics = checks.data_metrics(
        checks.run_checks(candidates.rule_candidates(catalog), fetched_rows)
    )
    schemas = catalog.select("schema_name").distinct()
    return scorecards.audit_summary(
        schemas, catalog, design_issues(catalog), metrics, fetched_rows
    )


def _load_fetched_rows(spark: SparkSession, folder: str) -> FetchedRows:
    return FetchedRows(Warehouse(spark, folder).table("sample_rows"))
