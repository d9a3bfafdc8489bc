"""Incrementally update a content audit as sample files are added, modified or removed.

Each check's findings are cached by source file path and version. A run reads only the files that have no cached
findings for a required check, whatever caused the cache miss: the file may be new, rewritten or no longer superseded,
or a dictionary, exclusion or format may have changed.

Dictionary files are parsed only when their contents change. Checks are replanned on every run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo import __version__
from crivo.functions.choices import translate
from crivo.functions.formats import ValueFormat
from crivo.operators.catalog import EXTRAS
from crivo.operators.checks import (
    CHECK_KEY,
    build_check_results,
    distinct_checks,
    compute_findings,
)
from crivo.plans.data_audit import (
    METRICS,
    REPORT_FOLDER,
    planned_checks,
    result_sections,
)
from crivo.plans.model_audit import record_rejected_files
from crivo.plans.options import DEFAULT_OPTIONS, AuditOptions
from crivo.runtime.frames import run_concurrently, local_frame
from crivo.runtime.scratch import materialize, scratch_scope
from crivo.runtime.skew import lookup_join
from crivo.sinks.reports import Report
from crivo.sinks.versioned import VersionedTable
from crivo.sources.dictionaries import (
    ACCEPTED,
    Dictionary,
    DictionaryFiles,
    DictionaryFolder,
    DictionarySource,
)
from crivo.sources.file_sets import FileSet
from crivo.sources.sample_files import SampleFiles, with_sample_names
from crivo.sources.samples import SAMPLE_KEY

STATE_FOLDER = "incremental_state"

# Name of the report note that lists every file in a run with its status and ``was_read`` flag.
SAMPLE_FILES = "sample_files"

_FILE_KEY = ["file_path", "file_version"]
_FINDING_KEY = [*CHECK_KEY, "validator", *_FILE_KEY]
_FINDING_FIELDS = (
    "".join(f"{name} string, " for name in _FINDING_KEY)
    + "file_status string, fetched_rows bigint, evaluated_rows bigint, invalid_rows bigint, examples array<string>"
)


def run_incremental_audit(
    spark: SparkSession,
    dictionary: DictionarySource,
    samples: FileSet,
    output_folder: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    run_stamp: str | None = None,
) -> Report:
    """Write the full ``run_data_audit`` report for the current files, reusing findings from previous runs.

    Each metric also includes the ``file_path`` selected for its table and a ``sample_state`` comparing that path with
    the last successful run's: NEW, UNCHANGED, REPLACED, REMOVED or ABSENT. Findings are saved in the output folder
    before the report is written, so they do not need to be recomputed if the run is then interrupted.
    """
    report = Report(
        spark,
        f"{output_folder}/{REPORT_FOLDER}",
        run_stamp,
        options.report_format,
        options.schema_folders,
    )
    findings_table = VersionedTable(spark, f"{output_folder}/{STATE_FOLDER}/findings")
    manifest = VersionedTable(spark, f"{output_folder}/{STATE_FOLDER}/files")
    with report.recorded_run(), scratch_scope():
        loaded_dictionary = _load_cached_dictionary(
            spark, dictionary, f"{output_folder}/{STATE_FOLDER}/dictionaries"
        )
        files, candidates = run_concurrently(
            spark,
            [
                lambda: materialize(with_sample_names(samples.versions())),
                lambda: planned_checks(
                    options.catalog(Dictionary(loaded_dictionary.lines)), None, options
                ),
            ],
        )
        checks = distinct_checks(candidates, F.col("schema_name")).withColumn(
            "validator", _validator_digest(options.formats)
        )
        required_checks = materialize(
            checks.join(_select_file_per_sample(files), list(SAMPLE_KEY))
        )

        cached_findings = (
            findings_table.read()
            if findings_table.exists()
            else local_frame(spark, [], _FINDING_FIELDS)
        )
        current_findings = cached_findings.join(files, _FILE_KEY, "left_semi")
        pending_checks = materialize(
            required_checks.join(cached_findings, _FINDING_KEY, "left_anti")
        )
        if not pending_checks.isEmpty():
            current_findings = current_findings.unionByName(
                _compute_missing_findings(pending_checks, files, samples, options)
            )
        findings_table.replace(current_findings)
        saved_findings = findings_table.read()

        def write_sections() -> None:
            findings = saved_findings.join(
                required_checks, _FINDING_KEY, "left_semi"
            ).drop(*_FILE_KEY, "validator", "file_status")
            sections = result_sections(
                candidates,
                build_check_results(candidates, F.col("schema_name"), findings),
            )
            previous_files = manifest.read() if manifest.exists() else files.limit(0)
            report.write(
                sections
                | {
                    METRICS: _with_sample_states(
                        sections[METRICS], files, previous_files
                    )
                }
            )

        def write_notes() -> None:
            statuses = materialize(
                _file_statuses(files, saved_findings, pending_checks)
            )
            report.write_notes(SAMPLE_FILES, statuses)
            record_rejected_files(report, "rejected_sample_files", statuses)
            record_rejected_files(report, "rejected_files", loaded_dictionary.files)

        run_concurrently(spark, [write_sections, write_notes])
        manifest.replace(files)
    return report


def _load_cached_dictionary(
    spark: SparkSession, source: DictionarySource, cache_folder: str
) -> Dictionary:
    """Load the dictionary, caching file-based sources in ``cache_folder`` by content digest for later runs."""
    if not isinstance(source, (DictionaryFiles, DictionaryFolder)):
        return source.load(spark)
    cache_path = f"{cache_folder}/{__version__}-{source.digest(spark)}"
    lines_table, files_table = (
        VersionedTable(spark, f"{cache_path}/{field}") for field in Dictionary._fields
    )
    if not lines_table.exists():
        dictionary = source.load(spark)
        # Write the lines table last, because its existence marks the cache entry as complete.
        if dictionary.files is not None:
            files_table.replace(dictionary.files)
        lines_table.replace(dictionary.lines.drop(EXTRAS))
    return Dictionary(
        lines_table.read(), files_table.read() if files_table.exists() else None
    )


def _validator_digest(formats: Sequence[ValueFormat]) -> Column:
    """Return a hash of the check digit rules for each ``semantic_tag``, or '' if it has none.

    The cache key needs this because a check's pattern does not capture these rules.
    """
    rules = {
        spec.tag: repr(spec.document) for spec in reversed(formats) if spec.document
    }
    return (
        F.coalesce(F.md5(translate("semantic_tag", rules)), F.lit(""))
        if rules
        else F.lit("")
    )


def _select_file_per_sample(files: DataFrame) -> DataFrame:
    """Return the single accepted file for each ``SAMPLE_KEY``. Selection depends on file name, not contents."""
    return files.filter(F.col("status") == ACCEPTED).selectExpr(
        "schema_name scope", "table_name table_key", *_FILE_KEY
    )


def _compute_missing_findings(
    pending_checks: DataFrame, files: DataFrame, samples: FileSet, options: AuditOptions
) -> DataFrame:
    """Return a row for every pending check, so that even empty or malformed files are not read again."""
    source = SampleFiles(
        samples.tree(files.join(pending_checks, "file_path", "left_semi"))
    )
    checks_with_status = pending_checks.join(
        source.files.selectExpr("file_path", "status AS file_status"), "file_path"
    )
    return checks_with_status.join(
        compute_findings(pending_checks, source, options.formats),
        list(CHECK_KEY),
        "left",
    )


def _with_sample_states(
    metrics: DataFrame, files: DataFrame, previous_files: DataFrame
) -> DataFrame:
    previous_paths = _select_file_per_sample(previous_files).selectExpr(
        *SAMPLE_KEY, "file_path AS previous_path"
    )
    state = (
        F.when(F.isnull("previous_path"), "NEW")
        .when(F.isnull("file_path"), "REMOVED")
        .when(F.col("file_path") == F.col("previous_path"), "UNCHANGED")
        .otherwise("REPLACED")
    )
    joined_paths = _select_file_per_sample(files).join(
        previous_paths, list(SAMPLE_KEY), "full"
    )
    keyed_metrics = metrics.withColumns(
        {"scope": F.col("schema_name"), "table_key": F.upper("table_name")}
    )
    enriched_metrics = lookup_join(
        keyed_metrics,
        joined_paths.select(*SAMPLE_KEY, "file_path", state.alias("sample_state")),
        SAMPLE_KEY,
    )
    return enriched_metrics.drop(*SAMPLE_KEY).fillna({"sample_state": "ABSENT"})


def _file_statuses(
    files: DataFrame, findings: DataFrame, pending_checks: DataFrame
) -> DataFrame:
    """Return each file's status and ``was_read`` flag. Files not yet checked keep their name-based status."""
    read_statuses = findings.select("file_path", "file_status").distinct()
    read_flags = pending_checks.selectExpr("file_path", "true AS was_read").distinct()
    joined = (
        files.join(read_statuses, "file_path", "left")
        .join(read_flags, "file_path", "left")
        .fillna({"was_read": False})
    )
    return joined.selectExpr(
        *_FILE_KEY,
        "schema_name",
        "table_name",
        "coalesce(file_status, status) status",
        "was_read",
    )
