"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from crivo.operators.candidates import annotate_catalog, rule_candidates
from crivo.operators.checks import run_checks
from crivo.operators.redundancy import top_duplicates
from crivo.queries import design, loading, samples, stored_tables, structure
from crivo.runtime.scratch import materialize
from crivo.runtime.tuning import session_settings
from crivo.sources.samples import StoredTables
from tests.helpers import make_catalog, get_executed_plan, collect_tuples


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


@pytest.mark.parametrize(
    "query",
    [loading.catalog_normalize, design.prefix_type_issues, samples.rule_candidates],
    ids=lambda query: query.__name__,
)
def test_row_level_transforms_use_one_scan_and_no_shuffle_join_or_python_udf(
    spark, folder, query
):
    plan = get_executed_plan(query(spark, folder))
    assert len(get_scanned_columns(plan)) == 1 and not re.search(
        "Exchange|Join|Python|Pandas", plan
    )


def test_all_design_rules_use_two_scans_and_one_shuffle(spark, folder):
    plan = get_executed_plan(design.metadata_issues(spark, folder))
    assert (len(get_scanned_columns(plan)), count_shuffles(plan)) == (2, 1)


def test_unused_columns_are_pruned(spark, folder):
    plan = get_executed_plan(design.key_coverage_issues(spark, folder))
    assert get_scanned_columns(plan) == [
        {"line_no", "owner", "table_name", "constraints"}
    ]
    plan = get_executed_plan(stored_tables.cpf_conformity(spark, folder))
    assert get_scanned_columns(plan) == [{"num_cpf"}, {"num_cpf_destinatario"}]


def test_csv_contents_are_not_shuffled(spark, folder):
    assert (
        count_shuffles(get_executed_plan(loading.catalog_files_load(spark, folder)))
        == 0
    )
    assert (
        count_shuffles(get_executed_plan(loading.sample_files_load(spark, folder))) == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        stored_tables.top_duplicates,
        loading.limited_sample_extract,
        structure.table_keywords,
    ],
    ids=lambda query: query.__name__,
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, folder, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, folder))
    )


def test_exclusions_do_not_shuffle_the_catalog(spark, folder):
    assert count_shuffles(get_executed_plan(loading.exclude_tables(spark, folder))) == 0


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every intermediate table written during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.fixture(scope="module")
def long_texts(spark):
    """Return a table with 10 MB of incompressible text per string column and only one duplicated value."""
    text_expr = "concat_ws('', transform(sequence(1, 32), part -> sha2(greatest(id, 2) || '/' || part, 256)))"
    return materialize(
        spark.range(0, 5000, numPartitions=2).selectExpr(
            "id", f"{text_expr} num_cpf", f"{text_expr} txt_nota"
        )
    )


def test_data_checks_do_not_shuffle_invalid_or_unique_strings(
    spark, long_texts, either_route
):
    candidates_df = rule_candidates(
        annotate_catalog(
            make_catalog(
                spark, [{"column_name": "NUM_CPF"}, {"column_name": "TXT_NOTA"}]
            )
        )
    )
    bytes_before = get_shuffle_write_bytes(spark)
    results_df = run_checks(
        candidates_df, StoredTables({("loja", "cliente"): long_texts})
    )
    actual = collect_tuples(
        results_df.selectExpr("column_name", "invalid_rows", "size(examples)")
    )
    assert actual == [("NUM_CPF", 5000, 5), ("TXT_NOTA", 2, 1)]
    top_duplicates_df = top_duplicates({"t": long_texts.select("txt_nota")})
    assert collect_tuples(
        top_duplicates_df.selectExpr("length(value)", "occurrences")
    ) == [(2048, 3)]
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 1_000_000


def test_format_check_counts_and_examples_share_one_scan(
    spark, folder, stored_plans, either_route
):
    plans = [get_executed_plan(samples.invalid_examples(spark, folder)), *stored_plans]
    assert (
        sum(
            "cells" in columns
            for plan in plans
            for columns in get_scanned_columns(plan)
        )
        == 1
    )


def test_only_columns_with_long_duplicate_values_are_rescanned(
    spark, stored_plans, either_route
):
    column_exprs = {
        "num_cpf": "string(id)",
        "nom_curto": "string(id % 9)",
        "txt_longo": "repeat(string(id % 9), 40)",
    }
    df = materialize(
        spark.range(100).selectExpr(
            "id", *(f"{expr} {name}" for name, expr in column_exprs.items())
        )
    )
    candidates_df = rule_candidates(
        annotate_catalog(
            make_catalog(spark, [{"column_name": name} for name in column_exprs])
        )
    )
    results_df = run_checks(candidates_df, StoredTables({("loja", "cliente"): df}))
    assert collect_tuples(results_df, "column_name", "examples") == [
        ("nom_curto", list("01234")),
        ("num_cpf", list("01234")),
        ("txt_longo", [digit * 40 for digit in "01234"]),
    ]
    scans = [columns for plan in stored_plans for columns in get_scanned_columns(plan)]
    assert [sum(name in columns for columns in scans) for name in column_exprs] == [
        1,
        1,
        2,
    ]


def test_table_context_scans_export_twice(spark, folder, stored_plans):
    plans = [get_executed_plan(structure.table_context(spark, folder)), *stored_plans]
    assert (
        sum(
            "constraints" in columns
            for plan in plans
            for columns in get_scanned_columns(plan)
        )
        == 2
    )


def test_format_check_codegen_stays_below_jit_method_size_limit(spark, folder, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        stored_tables.conformity_by_issuer(spark, folder).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
