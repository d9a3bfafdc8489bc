"""Run the design and content audits from a single dictionary load, with a shared stage log."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.operators.catalog import exclude_tables
from crivo.operators.checks import run_checks
from crivo.plans import data_audit, model_audit
from crivo.plans.options import DEFAULT_OPTIONS, AuditOptions
from crivo.runtime.frames import run_concurrently
from crivo.runtime.scratch import materialize, scratch_scope
from crivo.sinks.reports import Report, current_run_stamp
from crivo.sinks.stage_log import StageLog
from crivo.sources.dictionaries import DictionarySource
from crivo.sources.samples import SampleSource

LOG_FOLDER = "stage_log"
METADATA_LOAD = "metadata.load"
SAMPLES_LOAD = "samples.load"


class AuditRun(NamedTuple):
    """The design and content reports of a run, which share a run stamp and a stage log."""

    design: Report
    contents: Report
    log: StageLog
    log_folder: str | None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        output_folder: str,
        options: AuditOptions,
        run_stamp: str | None,
    ) -> "AuditRun":
        log = StageLog(spark)
        stamp = run_stamp or current_run_stamp()
        reports = (
            Report(
                spark,
                f"{output_folder}/{folder}",
                stamp,
                options.report_format,
                options.schema_folders,
                log,
            )
            for folder in (model_audit.REPORT_FOLDER, data_audit.REPORT_FOLDER)
        )
        return cls(
            *reports,
            log,
            f"{output_folder}/{LOG_FOLDER}" if options.stage_log else None,
        )

    @contextmanager
    def recorded(self) -> Iterator[None]:
        """Record the run status in the log and both reports, and clean up scratch tables on exit."""
        with self.log.saved_run(self.log_folder, self.design.run_stamp):
            with self.design.recorded_run(), self.contents.recorded_run(), scratch_scope():
                yield


def run_both_audits(
    spark: SparkSession,
    dictionary: DictionarySource,
    samples: SampleSource,
    output_folder: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    replies: model_audit.Replies = None,
    run_stamp: str | None = None,
) -> AuditRun:
    """Write the ``run_model_audit`` and ``run_data_audit`` reports concurrently, under the same run stamp.

    Unless disabled in the options, the run is appended to the ``stage_log`` table in the output folder, even on
    failure. In that log, ``metadata.load`` counts catalog rows before exclusions, ``samples.load`` counts the rows of
    the scanned tables, and each ``report.write`` counts the rows of one section.
    """
    run = AuditRun.at(spark, output_folder, options, run_stamp)

    def audit_design(catalog: DataFrame) -> None:
        model_audit.write_design_report(
            run.design, catalog, output_folder, options, replies
        )

    def audit_contents(catalog: DataFrame) -> None:
        candidates_df = data_audit.planned_checks(catalog, samples, options)
        with run.log.stage(SAMPLES_LOAD) as stage:
            results_df = run_checks(candidates_df, samples, options.formats)
            stage.row_count = scanned_rows(results_df, samples.scope())
        run.contents.write(data_audit.result_sections(candidates_df, results_df))

    with run.recorded():
        data_audit.require_sample_source(samples)
        with run.log.stage(METADATA_LOAD) as stage:
            loaded_dictionary = dictionary.load(spark)
            with stage.counting(options.typed_lines(loaded_dictionary)) as typed_df:
                full_catalog = materialize(typed_df)
            filtered_catalog = materialize(
                exclude_tables(full_catalog, options.exclusions)
            )
        run_concurrently(
            spark,
            [
                partial(audit_design, filtered_catalog),
                partial(audit_contents, filtered_catalog),
            ],
        )
        model_audit.record_rejected_files(
            run.design, "rejected_files", loaded_dictionary.files
        )
        data_audit.record_rejected_inputs(run.contents, loaded_dictionary, samples)
    return run


def scanned_rows(results_df: DataFrame, scope: Column) -> int:
    """Return the total number of rows that ``run_checks`` read across all tables."""
    table_counts_df = results_df.groupBy(scope, F.upper("table_name")).agg(
        F.max("fetched_rows").alias("rows")
    )
    return table_counts_df.agg(F.sum("rows")).first()[0] or 0
