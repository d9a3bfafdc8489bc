"""Tests for history tracking, schema discovery and type changes, on synthetic data small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crivo.operators.discovery import (
    discover_references,
    find_candidate_keys,
    find_similar_tables,
)
from crivo.operators.history import column_history, indicator_trend
from crivo.operators.type_changes import type_change_blockers
from crivo.plans import model_audit
from crivo.queries import evolution, tax_office
from crivo.runtime.frames import local_frame, union_all
from crivo.sinks.reports import Report
from tests.helpers import (
    make_catalog,
    connect_duckdb,
    make_fetched_rows,
    collect_tuples,
)


def test_indicator_trend_orders_by_run_timestamp_and_skips_invalid_rows(spark):
    runs = [
        ("20250301_0000", "7.5"),
        (" 20250101_2359\xa0", "10.00"),
        ("20250301_0000", " 5 "),
    ]
    runs += [
        ("20250401_0000", "5.00"),
        ("20250229_0000", "1"),
        ("20250101_2400", "1"),
        (None, "1"),
    ]
    runs += [("20250301_0000", "1,5"), ("20250501_0000", "1e1")]
    rows = [(line_no, "loja", "MQID001", *run) for line_no, run in enumerate(runs)]
    schema = "report_line bigint, schema_name string, indicator string, run_stamp string, value string"
    indicators_df = local_frame(spark, rows, schema)
    assert collect_tuples(
        indicator_trend(indicators_df).drop("schema_name", "indicator")
    ) == [
        ("20250101_2359", 1, 10.0, None, None, 0.0, "FIRST"),
        ("20250301_0000", 2, 5.0, "20250101_2359", -5.0, -5.0, "DOWN"),
        ("20250401_0000", 3, 5.0, "20250301_0000", 0.0, -5.0, "SAME"),
    ]


def test_indicator_trend_reads_both_report_folder_layouts(spark, tmp_path):
    for run_stamp, value, schema_folders in (
        ("20250201_0000", "60.00", False),
        ("20250101_0000", "50.00", True),
    ):
        df = local_frame(
            spark,
            [("007", "MQID001", value)],
            "schema_name string, indicator string, value string",
        )
        report = Report(
            spark,
            f"{tmp_path}/{model_audit.REPORT_FOLDER}",
            run_stamp,
            schema_folders=schema_folders,
        )
        report.write({model_audit.INDICATORS: df})
    trend_df = evolution.indicator_trend(spark, "unused", str(tmp_path))
    assert collect_tuples(trend_df, "schema_name", "score", "direction") == [
        ("007", 50.0, "FIRST"),
        ("007", 60.0, "UP"),
    ]
    with pytest.raises(FileNotFoundError):
        evolution.indicator_trend(spark, "unused", str(tmp_path / "absent"))


def test_column_history_tracks_changed_dropped_and_restored_column(spark):
    def make_snapshot(*columns):
        return make_catalog(
            spark,
            [{"column_name": name, "data_length": length} for name, length in columns],
        )

    days = [datetime(2025, 1, day) for day in (1, 2, 3)]
    snapshots = [
        make_snapshot(("A", 2), ("A", 9), ("B", 1)),
        make_snapshot(("B", 1)),
        make_snapshot(("A", 2), ("B", 1)),
    ]
    timestamps = (F.lit(str(day)).cast("timestamp_ntz") for day in days)
    updates_df = union_all(
        df.withColumn("exported_at", timestamp)
        for df, timestamp in zip(snapshots, timestamps)
    )
    history_df = column_history(
        make_snapshot(("A", 1), ("B", 1)), updates_df.union(updates_df)
    )
    assert collect_tuples(
        history_df,
        "column_name",
        "version_no",
        "valid_from",
        "valid_to",
        "ended_by",
        "data_length",
    ) == [
        ("A", 1, None, days[0], "CHANGED", 1),
        ("A", 2, days[0], days[1], "DROPPED", 2),
        ("A", 3, days[2], None, "", 2),
        ("B", 1, None, None, "", 1),
    ]


def test_table_similarity_threshold_is_inclusive(spark):
    tables = {
        "T": "ABCDEFGHIJ",
        "T_BKP": "abcdefg",
        "U": "ABCDEF",
        "X": "AB",
        "Y": "AB",
    }
    lines = [
        {"table_name": table, "column_name": name}
        for table, names in tables.items()
        for name in names
    ]
    lines += [
        {"owner": "RH", "table_name": "V", "column_name": name} for name in "ABCDEFGHIJ"
    ]
    assert collect_tuples(
        find_similar_tables(make_catalog(spark, lines + lines[:3]), ["_BKP"])
    ) == [
        ("loja", "T", "T_BKP", 7, 10, 0.7, False, True),
        ("loja", "T_BKP", "U", 6, 7, 6 / 7, True, False),
    ]


def test_candidate_keys_are_minimal_and_non_null(spark):
    names = ["ID", "A", "B", "GAPPY", "SAME", "UNDESCRIBED"]
    rows = [
        ("1", "x", "p", "1", "s", "1"),
        ("2", "x", "q", "2", "s", "2"),
        ("3", "y", " p", "NULL", "s", "3"),
    ]
    catalog_df = make_catalog(
        spark, [{"column_name": name.lower()} for name in names[:-1]]
    )
    keys_df = find_candidate_keys(
        catalog_df,
        make_fetched_rows(spark, [dict(zip(names, row)) for row in rows + rows[:1]]),
    )
    assert collect_tuples(keys_df) == [
        (1, "loja", "CLIENTE", "A", "B", 3),
        (1, "loja", "CLIENTE", "ID", "", 3),
    ]


def test_incompatible_values_block_type_change(spark):
    values_by_column = {
        "DAT_A": [
            "29/02/2024 23:59:59",
            "0001-01-01",
            "2023-02-29",
            "0000-01-01",
            "2024-01-01 24:00:00",
            None,
        ],
        "QTD_A": ["+3.00", "3.5", "3."],
        "VLR_A": [" -0.25 ", "nan"],
        "SIG_UF": ["CE", "🙂🙂", "CEA"],
        "FLG_A": [],
    }
    catalog_df = make_catalog(
        spark, [{"column_name": name, "data_length": 30} for name in values_by_column]
    )
    fetched = make_fetched_rows(
        spark,
        [{name: text} for name, texts in values_by_column.items() for text in texts],
    )
    blockers_df = type_change_blockers(catalog_df, fetched)
    assert collect_tuples(
        blockers_df,
        "column_name",
        "evaluated_rows",
        "blocking_rows",
        "first_blocker",
        "verdict",
    ) == [
        ("DAT_A", 5, 3, "2023-02-29", "BLOCKED"),
        ("FLG_A", 0, 0, None, "UNKNOWN"),
        ("QTD_A", 3, 2, "3.5", "BLOCKED"),
        ("SIG_UF", 3, 1, "CEA", "BLOCKED"),
        ("VLR_A", 1, 0, None, "READY"),
    ]


def test_references_are_ranked_by_key_coverage(spark):
    tables = {
        "few": spark.range(1, 3).toDF("a"),
        "many": spark.range(1, 9).toDF("b"),
        "uses": local_frame(
            spark,
            [(1, "1"), (1, "1"), (2, "1"), (99, "1"), (None, "1")],
            "c int, d string",
        ),
        "texts": local_frame(spark, [("1",)], "e string"),
    }
    assert collect_tuples(
        discover_references(
            tables, {"few": "a", "many": "b", "texts": "e"}, min_share=0.75
        )
    ) == [
        ("FEW", "A", "MANY", "B", 2, 2, 2, 8, 0.25, 1),
        ("USES", "C", "FEW", "A", 4, 3, 2, 2, 1.0, 1),
        ("USES", "C", "MANY", "B", 4, 3, 2, 8, 0.25, 2),
    ]


def test_discovered_references_match_pairwise_joins(spark, data_dir):
    folder = data_dir / "sf0.001"
    connection, expected = connect_duckdb(folder), []
    schemas = {
        name: connection.sql(f"DESCRIBE {name}").fetchall()
        for name in tax_office.UNCATALOGED_TABLES
    }
    int_types = ("INTEGER", "BIGINT")
    int_columns = [
        (table, name)
        for table in schemas
        for name, dtype, *_ in schemas[table]
        if dtype in int_types
    ]
    first_columns = {
        (table, schemas[table][0][0])
        for table in schemas
        if table not in tax_office.KEYLESS_TABLES
    }
    key_columns = first_columns.intersection(int_columns)
    for table, column in int_columns:
        for parent_table, key in key_columns:
            query = f"SELECT count({column}), count_if({column} IN (SELECT {key} FROM {parent_table})) FROM {table}"
            checked_count, matched_count = connection.execute(query).fetchone()
            if (
                parent_table != table
                and matched_count
                and 100 * matched_count >= 95 * checked_count
            ):
                expected.append(
                    (
                        table.upper(),
                        column.upper(),
                        parent_table.upper(),
                        checked_count,
                        matched_count,
                    )
                )
    references_df = evolution.discovered_references(spark, str(folder))
    compared_columns = (
        "table_name",
        "column_name",
        "referenced_table",
        "checked_rows",
        "matched_rows",
    )
    assert collect_tuples(references_df, *compared_columns) == sorted(
        expected, key=repr
    )
