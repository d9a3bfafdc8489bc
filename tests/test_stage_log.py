"""Test the run log for both audits using synthetic table data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from crivo.queries import sql
from crivo.sinks.reports import Report
from tests.helpers import collect_tuples


@pytest.mark.parametrize("schema_folders", [True, False])
def test_run_logs_section_row_counts_without_reading_output(
    spark, tmp_path, monkeypatch, schema_folders
):
    df = spark.range(10).selectExpr("id", "string(id % 3) schema_name")
    report = Report(spark, str(tmp_path), "s", schema_folders=schema_folders)
    with monkeypatch.context() as patch:
        patch.delattr(type(spark), "read")
        with report.recorded_run():
            report.write(
                {"some": df, "none": df.filter("id < 0"), "never": df.limit(0)}
            )
    sections_df = (
        report.read("runs")
        .select(F.inline("sections"))
        .filter("duration_ms > 0 AND bytes_written > 0")
    )
    assert collect_tuples(sections_df, "section", "row_count") == [
        ("never", 0),
        ("none", 0),
        ("some", 10),
    ]
