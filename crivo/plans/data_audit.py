"""Content audit: run format and duplicate checks on candidate columns selected from the data dictionary."""

from pyspark.sql import DataFrame, SparkSession

from crivo.errors import AuditInputError
from crivo.operators.candidates import annotate_catalog, rule_candidates
from crivo.operators.catalog import restore_dropped_columns
from crivo.operators.checks import data_issues, data_metrics, run_checks
from crivo.plans.model_audit import CANDIDATES, record_rejected_files
from crivo.plans.options import DEFAULT_OPTIONS, AuditOptions
from crivo.runtime.scratch import materialize, scratch_scope
from crivo.sinks.reports import Report
from crivo.sources.dictionaries import Dictionary, DictionarySource
from crivo.sources.sample_files import SampleFiles
from crivo.sources.samples import SampleSource, StoredTables

REPORT_FOLDER = "issues_dados"

METRICS = "data_quality_metrics"
ISSUES = "data_quality_issues"


def run_data_audit(
    spark: SparkSession,
    dictionary: DictionarySource,
    samples: SampleSource,
    output_folder: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    run_stamp: str | None = None,
) -> Report:
    """Run all checks derived from the dictionary against ``samples``, and write candidates, metrics and issues.

    Tables absent from the source are reported as missing. ``StoredTables`` is an explicit selection, so with that
    source only the given tables are audited.
    """
    report = Report(
        spark,
        f"{output_folder}/{REPORT_FOLDER}",
        run_stamp,
        options.report_format,
        options.schema_folders,
    )
    with report.recorded_run(), scratch_scope():
        require_sample_source(samples)
        loaded_dictionary = dictionary.load(spark)
        report.write(
            data_sections(options.catalog(loaded_dictionary), samples, options)
        )
        record_rejected_inputs(report, loaded_dictionary, samples)
    return report


def data_sections(
    catalog: DataFrame, samples: SampleSource, options: AuditOptions = DEFAULT_OPTIONS
) -> dict[str, DataFrame]:
    """Run the content checks and return the report sections, keyed by name."""
    candidates_df = planned_checks(catalog, samples, options)
    return result_sections(
        candidates_df, run_checks(candidates_df, samples, options.formats)
    )


def planned_checks(
    catalog: DataFrame, samples: SampleSource | None, options: AuditOptions
) -> DataFrame:
    """Materialize the catalog's candidate checks. A ``StoredTables`` source restricts them to its own tables."""
    if isinstance(samples, StoredTables):
        catalog = samples.described_in(catalog)
    return materialize(
        rule_candidates(
            annotate_catalog(restore_dropped_columns(catalog), options.formats)
        )
    )


def result_sections(
    candidates_df: DataFrame, results_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        CANDIDATES: candidates_df,
        METRICS: data_metrics(results_df),
        ISSUES: data_issues(results_df),
    }


def record_rejected_inputs(
    report: Report, dictionary: Dictionary, samples: SampleSource
) -> None:
    record_rejected_files(report, "rejected_files", dictionary.files)
    if isinstance(samples, SampleFiles):
        record_rejected_files(report, "rejected_sample_files", samples.files)


def require_sample_source(samples: object) -> None:
    if not isinstance(samples, SampleSource):
        raise AuditInputError(
            f"Unknown sample source of type {type(samples).__name__}; "
            "use FetchedRows, SampleFiles, StoredTables or DatabaseTables"
        )
