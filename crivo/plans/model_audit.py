"""Design audit: report issues, fixes, measures and indicators for every schema in a data dictionary."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.operators.candidates import annotate_catalog, rule_candidates
from crivo.operators.catalog import restore_dropped_columns
from crivo.operators.issues import column_issues, design_issues
from crivo.operators.measures import (
    indicators,
    measures_with_tables,
    schema_totals,
    table_volumes,
)
from crivo.operators.rules import TABLE_COMMENT
from crivo.operators.suggestions import with_ddl, with_suggestions
from crivo.plans.context_export import context_report, context_sections
from crivo.plans.options import DEFAULT_OPTIONS, AuditOptions
from crivo.runtime.frames import run_concurrently
from crivo.runtime.scratch import materialize, scratch_scope
from crivo.sinks.reports import Report
from crivo.sources.dictionaries import ACCEPTED, DictionarySource

REPORT_FOLDER = "issues_metadados"

CATALOG = "schema_metadata"
CANDIDATES = "data_quality_rule_candidates"
MEASURES = "metadata_measures"
ISSUES = "metadata_issues"
INDICATORS = "metadata_metrics"

# Text generator replies in the format ``suggest_comments`` expects, or a function that returns them for a catalog.
Replies = DataFrame | Callable[[DataFrame], DataFrame] | str | None


def run_model_audit(
    spark: SparkSession,
    dictionary: DictionarySource,
    output_folder: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    replies: Replies = None,
    run_stamp: str | None = None,
) -> Report:
    """Audit the design of all schemas and write the five sections of the report.

    Unusable dictionary files are recorded in ``rejected_files`` and do not block other schemas. Without ``replies``,
    no comments are suggested. If ``options.save_context`` is set, the context is also saved, without reloading the
    dictionary.
    """
    report = Report(
        spark,
        f"{output_folder}/{REPORT_FOLDER}",
        run_stamp,
        options.report_format,
        options.schema_folders,
    )
    with report.recorded_run(), scratch_scope():
        loaded_dictionary = dictionary.load(spark)
        write_design_report(
            report,
            materialize(options.catalog(loaded_dictionary)),
            output_folder,
            options,
            replies,
        )
        record_rejected_files(report, "rejected_files", loaded_dictionary.files)
    return report


def write_design_report(
    report: Report,
    catalog: DataFrame,
    output_folder: str,
    options: AuditOptions,
    replies: Replies,
) -> None:
    """Write the report sections for a materialized catalog, plus its context if ``options.save_context`` is set."""
    report.write(model_sections(catalog, options, replies))
    if options.save_context:
        context = context_report(report.spark, output_folder, report.run_stamp, options)
        with context.recorded_run():
            context.lay_out_for(catalog)
            context.write(context_sections(catalog))


def model_sections(
    catalog: DataFrame, options: AuditOptions = DEFAULT_OPTIONS, replies: Replies = None
) -> dict[str, DataFrame]:
    """Return the design report sections by name. ``catalog`` is scanned repeatedly, so it should be cheap to read."""
    settings = options.rules
    if "tab_comments" not in catalog.columns:
        settings = replace(
            settings, disabled_rules=(*settings.disabled_rules, TABLE_COMMENT)
        )
    full_catalog = restore_dropped_columns(catalog)

    def build_issues_with_fixes() -> DataFrame:
        issues = design_issues(full_catalog, settings)
        if options.site_rules:
            issues = issues.unionByName(column_issues(full_catalog, options.site_rules))
        resolved_replies = replies(full_catalog) if callable(replies) else replies
        return with_ddl(
            with_suggestions(
                issues, settings, options.irregular_plurals, resolved_replies
            ),
            options.dialect,
        )

    issues, totals, volumes = run_concurrently(
        catalog.sparkSession,
        [
            build_issues_with_fixes,
            lambda: materialize(schema_totals(full_catalog, settings)),
            lambda: table_volumes(full_catalog),
        ],
    )
    annotated_catalog = annotate_catalog(full_catalog, options.formats)
    return {
        CATALOG: annotated_catalog.drop(
            *set(full_catalog.columns) - set(catalog.columns)
        ),
        CANDIDATES: rule_candidates(annotated_catalog),
        MEASURES: measures_with_tables(totals, volumes),
        ISSUES: issues,
        INDICATORS: indicators(totals),
    }


def record_rejected_files(
    report: Report, note_name: str, files: DataFrame | None
) -> None:
    """Record the files that were not accepted, with their status as the reason, unless the note already exists."""
    if files is not None and not report.has(note_name):
        report.write_notes(note_name, files.filter(F.col("status") != ACCEPTED))
