"""Tests for reports with too many schemas for one partition per schema. Data dictionaries are synthetic."""

import json
from zlib import crc32

import pytest

from crivo.plans import data_audit, model_audit
from crivo.plans.full_audit import FullAudit
from crivo.sinks.reports import MAX_SCHEMA_FOLDERS, SCHEMA_GROUPS, Report
from crivo.sources.dictionaries import UnifiedExport
from tests.helpers import (
    assert_same_rows,
    make_export,
    make_fetched_rows,
    get_executed_plan,
    collect_tuples,
)

SCHEMA_NAMES = [f"s{number}" for number in range(MAX_SCHEMA_FOLDERS + 1)]


@pytest.fixture(scope="module")
def dictionary(spark):
    return UnifiedExport(make_export(spark, [{"owner": name} for name in SCHEMA_NAMES]))


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_many_schemas_share_partitions_and_round_trip(spark, tmp_path, file_format):
    df = spark.range(len(SCHEMA_NAMES)).selectExpr(
        "if(id = 0, '', lpad(id, 4, '0')) schema_name", "concat('é', id) text"
    )
    Report(spark, str(tmp_path), "many", file_format).write(
        {"notes": df, "none": df.limit(0)}
    )
    assert len(list(tmp_path.glob("notes/**/part-*"))) <= SCHEMA_GROUPS

    report = Report(spark, str(tmp_path), "many", file_format)
    assert_same_rows(report.read("notes"), df)
    assert collect_tuples(report.read("notes", "0007"), "text") == [("é7",)]
    assert "PartitionFilters: [isnotnull(schema_name_group" in get_executed_plan(
        report.read("notes", "0007")
    )
    assert report.read("none").count() == 0

    Report(spark, str(tmp_path), "few", file_format).write(
        {"notes": df.filter("schema_name = '0007'")}
    )
    assert collect_tuples(
        report.read_all_runs("notes").groupBy("run_stamp").count()
    ) == [("few", 1), ("many", len(SCHEMA_NAMES))]


def test_audit_of_many_schemas_resumes_after_mid_batch_interruption(
    spark, dictionary, tmp_path, through_hadoop, monkeypatch
):
    def interrupt(statuses):
        raise KeyboardInterrupt

    samples = make_fetched_rows(spark, [])
    interrupted_audit, resumed_audit = (
        FullAudit(spark, dictionary, samples, through_hadoop(tmp_path), "s")
        for _ in range(2)
    )
    interrupted_audit.run(waves=3, stop_after=1)
    completed_files = set(tmp_path.glob("issues_*/*/run_stamp=s/**/part-*"))
    monkeypatch.setattr(interrupted_audit.ledger, "upsert", interrupt)
    with pytest.raises(KeyboardInterrupt):
        interrupted_audit.run(waves=3)

    summary_df = resumed_audit.run()
    assert collect_tuples(summary_df.groupBy("status").count()) == [
        ("SUCCESS", len(SCHEMA_NAMES))
    ]
    for report, section, count_column in (
        (resumed_audit.model_report, model_audit.CATALOG, "input_columns"),
        (resumed_audit.model_report, model_audit.ISSUES, "metadata_issue_rows"),
        (resumed_audit.data_report, data_audit.METRICS, "metric_rows"),
    ):
        row_counts_df = (
            Report(spark, report.folder, "s")
            .read(section)
            .groupBy("schema_name")
            .count()
        )
        assert collect_tuples(row_counts_df) == collect_tuples(
            summary_df, "schema_name", count_column
        )
        assert (
            len(list(tmp_path.glob(f"issues_*/{section}/**/part-*")))
            <= 2 * SCHEMA_GROUPS
        )
    assert completed_files and all(file.exists() for file in completed_files)
