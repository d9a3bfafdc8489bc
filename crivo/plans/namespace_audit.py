"""Run the design and content audits on namespaces in a live catalog, given only their names."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.errors import AuditInputError, summarize_error
from crivo.operators.checks import run_checks
from crivo.plans import data_audit, model_audit
from crivo.plans.combined_audit import (
    METADATA_LOAD,
    SAMPLES_LOAD,
    AuditRun,
    scanned_rows,
)
from crivo.plans.options import DEFAULT_OPTIONS, AuditOptions
from crivo.runtime.frames import run_concurrently, local_frame, union_all
from crivo.runtime.scratch import materialize
from crivo.sinks.stage_log import FAILED, SUCCESS
from crivo.sources.namespaces import (
    Namespace,
    to_stored_tables,
    build_namespace_dictionary,
    read_namespace,
)

logger = logging.getLogger(__name__)

# Name of the note, written to both reports, that lists each namespace's status.
NAMESPACES = "namespaces"


class _CheckOutput(NamedTuple):
    catalog: DataFrame
    candidates: DataFrame
    results: DataFrame


def run_namespace_audit(
    spark: SparkSession,
    namespaces: str | Sequence[str],
    output_folder: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    replies: model_audit.Replies = None,
    run_stamp: str | None = None,
) -> AuditRun:
    """Audit the design and contents of one or more namespaces, treating each as a schema, and write both reports.

    Types, comments and statistics come from the catalog. Duplicate checks on analysed columns use their statistics,
    and only the columns needed by the remaining checks are read. An unknown or unreadable namespace is excluded from
    both reports without blocking the others; the ``namespaces`` note lists it as FAILED, with the reason.
    """
    names = (
        [namespaces] if isinstance(namespaces, str) else list(dict.fromkeys(namespaces))
    )
    options, failures = replace(options, keep_unknown=True), {}
    run = AuditRun.at(spark, output_folder, options, run_stamp)
    with run.recorded():
        with run.log.stage(METADATA_LOAD) as stage:
            loaded_namespaces = _describe_namespaces(spark, names, failures)
            stage.row_count = sum(
                len(namespace.columns) for namespace in loaded_namespaces
            )
        with run.log.stage(SAMPLES_LOAD) as stage:
            catalog, candidates, results = map(
                union_all,
                zip(
                    *_check_with_bisection(spark, loaded_namespaces, options, failures)
                ),
            )
            stage.row_count = scanned_rows(results, F.col("schema_name"))

        write_tasks = [
            lambda: model_audit.write_design_report(
                run.design, catalog, output_folder, options, replies
            ),
            lambda: run.contents.write(data_audit.result_sections(candidates, results)),
        ]
        run_concurrently(spark, write_tasks)
        status_rows = [
            (name, FAILED if name in failures else SUCCESS, failures.get(name))
            for name in names
        ]
        statuses = local_frame(
            spark, status_rows, "namespace string, status string, reason string"
        ).coalesce(1)
        for report in (run.design, run.contents):
            report.write_notes(NAMESPACES, statuses)
    for name, reason in failures.items():
        logger.warning("The namespace %s was not audited: %s", name, reason)
    return run


def _describe_namespaces(
    spark: SparkSession, names: Sequence[str], failures: dict[str, str]
) -> list[Namespace]:
    by_schema: dict[str, Namespace] = {}
    for name in names:
        try:
            namespace = read_namespace(spark, name)
            if (
                existing := by_schema.setdefault(namespace.schema_name, namespace)
            ) is not namespace:
                raise AuditInputError(
                    f"The namespace {existing.name} has the same name in reports"
                )
        except Exception as error:
            failures[name] = summarize_error(error)
    return list(by_schema.values())


def _check_with_bisection(
    spark: SparkSession,
    namespaces: list[Namespace],
    options: AuditOptions,
    failures: dict[str, str],
) -> Iterator[_CheckOutput]:
    """Check the namespaces as one batch, bisecting recursively on error to isolate the failing ones.

    A namespace is added to ``failures`` only if checking empty input still succeeds. Otherwise the failure is systemic
    (e.g. a full disk) and the error propagates.
    """
    try:
        catalog = materialize(
            options.catalog(build_namespace_dictionary(spark, namespaces))
        )
        tables = to_stored_tables(namespaces)
        candidates = data_audit.planned_checks(catalog, tables, options)
        output = _CheckOutput(
            catalog, candidates, run_checks(candidates, tables, options.formats)
        )
    except Exception as error:
        if not namespaces:
            raise
        midpoint = len(namespaces) // 2
        yield from _check_with_bisection(
            spark, namespaces[:midpoint], options, failures
        )
        if midpoint:
            yield from _check_with_bisection(
                spark, namespaces[midpoint:], options, failures
            )
        else:
            failures[namespaces[0].name] = summarize_error(error)
    else:
        yield output
