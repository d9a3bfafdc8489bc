"""Audit relational schemas and the tables they describe. Each job takes its inputs and options from a JSON file."""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from crivo.errors import AuditInputError
from crivo.plans.combined_audit import run_both_audits
from crivo.plans.context_export import export_context
from crivo.plans.data_audit import run_data_audit
from crivo.plans.full_audit import FullAudit
from crivo.plans.incremental_audit import run_incremental_audit
from crivo.plans.job_file import JobFile
from crivo.plans.model_audit import run_model_audit
from crivo.plans.namespace_audit import NAMESPACES, run_namespace_audit
from crivo.runtime.scratch import scratch_scope
from crivo.runtime.session import build_session
from crivo.sinks.reports import current_run_stamp
from crivo.sinks.stage_log import FAILED

logger = logging.getLogger(__name__)

EXIT_OK = 0
EXIT_FAILED_SCHEMAS = 1
EXIT_UNUSABLE_INPUT = 2

JOBS = {
    "model-audit": "check names, keys, types and comments, score each schema and suggest fixes",
    "data-audit": "check the format and the duplication of table contents",
    "incremental-audit": "repeat the data audit of a sample folder, reading only the files that have changed",
    "combined-audit": "run both audits at once, and log the duration and the volume of each stage",
    "namespace-audit": "run both audits on namespaces of Spark's catalog, using their stored statistics",
    "full-audit": "run both audits in waves of schemas; run it again with the same stamp to resume",
    "export-context": "save the context of every table and column as JSON",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crivo").setLevel(logging.INFO)
    try:
        config = json.loads(args.job_file.read_text(encoding="utf-8"))
        with scratch_scope():
            return _run_job(
                JobFile(
                    spark or build_session(f"crivo {args.job}"), config, os.environ
                ),
                args,
            )
    except (AuditInputError, FileNotFoundError, json.JSONDecodeError) as error:
        logger.error("%s", error)
        return EXIT_UNUSABLE_INPUT


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crivo", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, description in JOBS.items():
        command = subparsers.add_parser(name, help=description, description=description)
        command.add_argument(
            "job_file",
            type=Path,
            help="JSON file with the inputs, the output folder and the options",
        )
        command.add_argument(
            "--run-stamp",
            default=current_run_stamp(),
            help="default: the present minute in UTC",
        )
        if name == "full-audit":
            command.add_argument(
                "--waves",
                type=int,
                default=1,
                help="audit the schemas in this many groups",
            )
            command.add_argument(
                "--stop-after", type=int, help="stop after this many waves"
            )
    return parser


def _run_job(job: JobFile, args: argparse.Namespace) -> int:
    spark = job.spark
    run_stamp = args.run_stamp
    output = job.output()
    options = job.options()
    if args.job == "namespace-audit":
        run = run_namespace_audit(
            spark, job.namespaces(), output, options, job.replies(), run_stamp
        )
        return (
            EXIT_OK
            if run.design.read(NAMESPACES).filter(f"status = '{FAILED}'").isEmpty()
            else EXIT_FAILED_SCHEMAS
        )
    dictionary = job.dictionary()
    if args.job == "model-audit":
        run_model_audit(spark, dictionary, output, options, job.replies(), run_stamp)
    elif args.job == "data-audit":
        run_data_audit(spark, dictionary, job.samples(), output, options, run_stamp)
    elif args.job == "incremental-audit":
        run_incremental_audit(
            spark, dictionary, job.sample_file_set(), output, options, run_stamp
        )
    elif args.job == "combined-audit":
        run_both_audits(
            spark, dictionary, job.samples(), output, options, job.replies(), run_stamp
        )
    elif args.job == "export-context":
        export_context(spark, dictionary, output, options, run_stamp)
    else:
        audit = FullAudit(
            spark, dictionary, job.samples(), output, run_stamp, options, job.replies()
        )
        status_counts = dict(
            audit.run(args.waves, args.stop_after).groupBy("status").count().collect()
        )
        logger.info("Schemas of run %s by status: %s", run_stamp, status_counts)
        if FAILED in status_counts:
            return EXIT_FAILED_SCHEMAS
    return EXIT_OK
