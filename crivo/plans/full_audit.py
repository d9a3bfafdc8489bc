"""Run the design and content audits as a single resumable job.

Schemas are hashed into buckets called waves, and all schemas in a wave are audited in the same Spark jobs. A status
ledger records each schema's outcome once both of its reports are written. Restarting with the same run stamp skips
the schemas that succeeded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.operators.scorecards import SUMMARY_COUNTS, audit_summary
from crivo.plans import data_audit, model_audit
from crivo.plans.options import DEFAULT_OPTIONS, AuditOptions
from crivo.runtime.frames import run_concurrently
from crivo.runtime.scratch import materialize, scratch_scope
from crivo.runtime.skew import lookup_join
from crivo.sinks.reports import Report
from crivo.sinks.stage_log import FAILED, SUCCESS
from crivo.sinks.versioned import VersionedTable
from crivo.sources.dictionaries import ACCEPTED, Dictionary, DictionarySource
from crivo.sources.samples import SampleSource

logger = logging.getLogger(__name__)

PENDING = "PENDING"


class _SchemaBucket(NamedTuple):
    """The schemas whose names hash to bucket ``number``, where ``of`` is the total number of buckets."""

    number: int
    of: int

    @property
    def holds(self) -> Column:
        return _bucket_number(self.of) == self.number


class _StageFailed(Exception):
    """Raised when an audit stage fails. ``args`` holds the stage name and the reason."""


class FullAudit:
    """A run of the design audit and the content audit, identified by its output folder and run stamp.

    Reports are partitioned into one folder per schema, or per wave if there are too many schemas, so incomplete output
    can be rewritten without touching the files of completed schemas.
    """

    def __init__(
        self,
        spark: SparkSession,
        dictionary: DictionarySource,
        samples: SampleSource,
        output_folder: str,
        run_stamp: str,
        options: AuditOptions = DEFAULT_OPTIONS,
        replies: model_audit.Replies = None,
    ):
        data_audit.require_sample_source(samples)
        self.spark = spark
        self.dictionary = dictionary
        self.samples = samples
        self.options, self.replies = options, replies
        schema_folders = options.schema_folders or None
        self.model_report, self.data_report = (
            Report(
                spark,
                f"{output_folder}/{audit.REPORT_FOLDER}",
                run_stamp,
                options.report_format,
                schema_folders,
            )
            for audit in (model_audit, data_audit)
        )
        self.ledger = VersionedTable(
            spark, f"{output_folder}/schema_status/{run_stamp}", key=["schema_name"]
        )
        self.summary = VersionedTable(spark, f"{output_folder}/run_summary/{run_stamp}")

    def run(self, waves: int = 1, stop_after: int | None = None) -> DataFrame:
        """Start or resume the run and return the saved summary of each schema's status and counts.

        A higher ``waves`` count reduces the work lost in a crash. ``stop_after`` limits the number of waves processed
        by this call, for example to fit a maintenance window, and leaves the remaining schemas PENDING.
        """
        with scratch_scope():
            loaded_dictionary = self.dictionary.load(self.spark)
            self._open(loaded_dictionary)
            statuses = self.ledger.read()
            unfinished = statuses.filter(
                f"status != '{SUCCESS}' AND stage IS DISTINCT FROM 'load'"
            )
            bucket_numbers = (
                unfinished.select(_bucket_number(waves)).distinct().collect()
            )
            pending_buckets = [
                _SchemaBucket(number, waves) for (number,) in sorted(bucket_numbers)
            ][:stop_after]
            if pending_buckets:
                schemas = unfinished.select("schema_name").filter(
                    reduce(or_, (bucket.holds for bucket in pending_buckets))
                )
                lines = lookup_join(
                    loaded_dictionary.lines, schemas, ["schema_name"], "left_semi"
                )
                for report in (self.model_report, self.data_report):
                    report.lay_out_for(statuses)
                self._work_through(
                    pending_buckets,
                    schemas,
                    materialize(
                        self.options.catalog(loaded_dictionary._replace(lines=lines))
                    ),
                )
            self.summary.replace(self.ledger.read())
        return self.summary.read()

    def _open(self, dictionary: Dictionary) -> None:
        """Initialize the ledger and record rejected files, skipping anything already written for this run."""
        if not self.ledger.exists():
            self.model_report.require_unused_stamp()
            self.data_report.require_unused_stamp()
            if dictionary.files is not None:
                dictionary = dictionary._replace(files=materialize(dictionary.files))
            self.ledger.replace(_initial_statuses(dictionary))
        model_audit.record_rejected_files(
            self.model_report, "rejected_files", dictionary.files
        )
        data_audit.record_rejected_inputs(self.data_report, dictionary, self.samples)

    def _work_through(
        self,
        pending_buckets: list[_SchemaBucket],
        schemas: DataFrame,
        catalog: DataFrame,
    ) -> None:
        """Audit each bucket, bisecting and retrying on failure to isolate the failing schemas.

        A schema is marked FAILED only if an audit of empty input still succeeds. Otherwise the failure is systemic
        (e.g. a full disk), so the error is raised and the remaining schemas stay PENDING.
        """
        while pending_buckets:
            bucket = pending_buckets.pop(0)
            bucket_schemas = schemas.filter(bucket.holds)
            if not (
                failure := self._attempt(bucket_schemas, catalog.filter(bucket.holds))
            ):
                continue
            logger.warning("A wave of schemas failed in %s: %s", *failure.args)
            if bucket_schemas.select(F.xxhash64("schema_name")).distinct().count() > 1:
                pending_buckets[:0] = _split_bucket(bucket, bucket_schemas)
            elif systemic_failure := self._attempt(schemas.limit(0), catalog.limit(0)):
                raise systemic_failure.__cause__
            else:
                self.ledger.upsert(_status_rows(bucket_schemas, FAILED, *failure.args))

    def _attempt(self, schemas: DataFrame, catalog: DataFrame) -> _StageFailed | None:
        try:
            with scratch_scope():
                self._audit(schemas, catalog)
        except _StageFailed as failure:
            return failure
        return None

    def _audit(self, schemas: DataFrame, catalog: DataFrame) -> None:
        # The batch ID only advances on success, so each attempt overwrites the output of an incomplete previous one.
        batch_id = self.ledger.read().filter(F.col("status") == SUCCESS).count()

        def run_stage(
            name: str, report: Report, build: Callable[[], dict[str, DataFrame]]
        ) -> dict[str, DataFrame]:
            try:
                sections = build()
                report.write(sections, batch_id)
            except Exception as error:
                raise _StageFailed(
                    name, f"{type(error).__name__}: {error}".splitlines()[0]
                ) from error
            return sections

        build_model = partial(
            model_audit.model_sections, catalog, self.options, self.replies
        )
        build_data = partial(
            data_audit.data_sections, catalog, self.samples, self.options
        )
        stages = [
            ("model_audit", self.model_report, build_model),
            ("data_audit", self.data_report, build_data),
        ]
        model_sections, data_sections = run_concurrently(
            self.spark, [partial(run_stage, *args) for args in stages]
        )
        counts = audit_summary(
            schemas,
            model_sections[model_audit.CATALOG],
            model_sections[model_audit.ISSUES],
            data_sections[data_audit.METRICS],
            self.samples,
        )
        self.ledger.upsert(_status_rows(counts, SUCCESS))


def _bucket_number(waves: int) -> Column:
    return F.pmod(F.xxhash64("schema_name"), waves)


def _split_bucket(bucket: _SchemaBucket, schemas: DataFrame) -> list[_SchemaBucket]:
    """Bisect a bucket, repeating until both halves contain at least one schema."""
    while True:
        bucket_numbers = sorted(
            schemas.select(_bucket_number(2 * bucket.of)).distinct().collect()
        )
        sub_buckets = [
            _SchemaBucket(number, 2 * bucket.of) for (number,) in bucket_numbers
        ]
        if len(sub_buckets) > 1:
            return sub_buckets
        (bucket,) = sub_buckets


def _initial_statuses(dictionary: Dictionary) -> DataFrame:
    """Return each schema's initial status: FAILED if its dictionary file was rejected, otherwise PENDING."""
    if dictionary.files is None:
        return _status_rows(dictionary.lines.select("schema_name").distinct(), PENDING)
    is_rejected = F.col("status") != ACCEPTED
    return _status_rows(
        dictionary.files.filter("status NOT IN ('IGNORED', 'SUPERSEDED')"),
        F.when(is_rejected, FAILED).otherwise(PENDING),
        F.when(is_rejected, "load"),
        F.when(
            is_rejected,
            F.concat_ws(" ", "status", "missing_columns", F.lit("in"), "file_path"),
        ),
    )


def _status_rows(
    schemas: DataFrame,
    status: Column | str,
    stage: Column | str | None = None,
    reason: Column | str | None = None,
) -> DataFrame:
    """Build ledger rows. Count columns missing from ``schemas`` are set to null."""
    status_fields = {"status": status, "stage": stage, "reason": reason}
    return schemas.select(
        "schema_name",
        *[
            F.lit(value).cast("string").alias(name)
            for name, value in status_fields.items()
        ],
        *[
            name if name in schemas.columns else F.lit(None).cast("bigint").alias(name)
            for name in SUMMARY_COUNTS
        ],
    )
