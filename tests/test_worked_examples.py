"""Test queries end to end on the synthetic shop schema and sample rows against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from crivo.operators import reconcile
from crivo.operators.candidates import annotate_catalog, rule_candidates
from crivo.operators.changes import issue_changes
from crivo.operators.checks import with_availability, data_metrics, run_checks
from crivo.operators.issues import design_issues
from crivo.operators.measures import (
    indicators,
    measures,
    schema_totals,
    table_volumes,
    volume_rollup,
)
from crivo.operators.references import type_mismatches
from crivo.operators.renames import rename_conflicts, build_safe_script
from crivo.operators.scorecards import sample_coverage, schema_scorecard, worst_tables
from crivo.operators.suggestions import with_suggestions
from crivo.runtime.frames import local_frame
from tests.helpers import make_catalog, make_fetched_rows, collect_tuples
from tests.shop import HISTORY_TABLE, build_shop_dictionary_lines

NAME_COLLISION_LINES = [
    {"table_name": "GUIA", "column_name": "DSC_NOME"},
    {"table_name": "GUIA", "column_name": "NOME"},
    {"table_name": "GUIAS", "column_name": "ABC_X"},
    {"table_name": "GUIAS", "column_name": "XYZ_X"},
    {"table_name": "LOTES", "column_name": "TEXTO"},
]


@pytest.fixture(scope="module")
def shop(spark):
    return make_catalog(spark, build_shop_dictionary_lines())


@pytest.fixture(scope="module")
def stored(spark):
    customers = [
        (1, "52998224725", "x"),
        (1, "529.982.247-25", "y"),
        (2, None, "y"),
        (None, None, None),
    ]
    orders = [(10, 1), (11, 7), (12, 7), (13, None)]
    return {
        "cliente": local_frame(
            spark, customers, "cod_cliente int, num_cpf string, apelido string"
        ),
        "pedidos": local_frame(spark, orders, "seq_pedido int, cod_cliente int"),
    }


def test_rename_conflicts_detects_name_collisions(spark):
    conflicts_df = rename_conflicts(make_catalog(spark, NAME_COLLISION_LINES), {})
    assert collect_tuples(
        conflicts_df, "old_name", "new_name", "name_taken", "shared_target"
    ) == [
        ("ABC_X", "DSC_X", False, True),
        ("GUIAS", "GUIA", True, False),
        ("NOME", "DSC_NOME", True, False),
        ("XYZ_X", "DSC_X", False, True),
    ]


def test_safe_script_skips_collisions_and_renames_columns_before_table(spark):
    catalog_df = make_catalog(spark, NAME_COLLISION_LINES)
    assert collect_tuples(
        build_safe_script(catalog_df, with_suggestions(design_issues(catalog_df))),
        "step",
        "ddl",
    ) == [
        (3, "ALTER TABLE LOJA.LOTES RENAME COLUMN TEXTO TO DSC_TEXTO;"),
        (4, "ALTER TABLE LOJA.LOTES RENAME TO LOTE;"),
    ]


def test_issue_changes_reports_fixed_and_new_issues(spark):
    before_df = make_catalog(spark, [{"column_name": "NOM_A"}, {"table_name": "OUTRA"}])
    after_df = make_catalog(
        spark, [{"column_name": "NOM_A", "col_comments": "Nome", "num_distinct": -1}]
    )
    changes_df = issue_changes(
        before_df,
        after_df.withColumn(
            "exported_at", F.expr("TIMESTAMP_NTZ'2025-01-01 00:00:00'")
        ),
    )
    assert collect_tuples(changes_df, "rule", "change_type") == [
        ("MQME008", "FIXED"),
        ("MQME021", "NEW"),
    ]


def test_worst_tables_ranking(shop):
    ranking = collect_tuples(
        worst_tables(shop), "pos", "table_name", "issues", "referring_tables"
    )
    assert ranking == [
        (1, "PEDIDOS", 11, 0),
        (2, HISTORY_TABLE, 6, 0),
        (3, "CLIENTE", 5, 1),
    ]


def test_detects_foreign_key_type_mismatch(spark):
    mismatched_fk = {
        "table_name": "NOTA",
        "column_name": "COD_CLIENTE",
        "data_length": 9,
        "constraints": "FK (FOREIGN KEY)",
    }
    mismatches_df = type_mismatches(
        make_catalog(spark, [*build_shop_dictionary_lines(), mismatched_fk])
    )
    assert collect_tuples(mismatches_df, "declared_type", "referenced_type") == [
        ("VARCHAR2(9)", "NUMBER(22,0)")
    ]


def test_statistics_drift_compares_declared_and_measured_values(shop, stored):
    drift_df = reconcile.statistics_drift(shop, stored).filter(
        "column_name IN ('APELIDO', 'NOM_CLIENTE', 'NUM_CPF')"
    )
    metric_cols = (
        "declared_rows",
        "measured_rows",
        "measured_nulls",
        "measured_distinct",
        "overlong_rows",
    )
    assert collect_tuples(drift_df, "column_name", "presence", *metric_cols) == [
        ("APELIDO", "UNDESCRIBED", None, 4, 1, 2, None),
        ("NOM_CLIENTE", "NOT_STORED", 100, None, None, None, None),
        ("NUM_CPF", "BOTH", 100, 4, 2, 2, 1),
    ]


def test_detects_duplicate_keys_and_orphan_references_in_stored_rows(shop, stored):
    metric_cols = (
        "null_rows",
        "checked_rows",
        "distinct_keys",
        "repeated_keys",
        "largest_group",
    )
    assert collect_tuples(
        reconcile.check_declared_keys(shop, stored), "constraint_name", *metric_cols
    ) == [
        ("CLIENTE_UK1", 2, 2, 2, 0, 1),
        ("PK_CLIENTE", 1, 3, 2, 1, 2),
        ("SYS_C001", 0, 4, 4, 0, 1),
    ]
    metric_cols = ("null_rows", "checked_rows", "orphan_rows", "orphan_values")
    assert collect_tuples(
        reconcile.find_orphan_references(shop, stored), "table_name", *metric_cols
    ) == [("PEDIDOS", 1, 3, 2, 1)]


def test_sample_coverage_and_schema_scorecard(spark):
    lines = [{"column_name": name} for name in ("NUM_CPF", "NUM_CEP", "NUM_CNPJ")]
    catalog_df = make_catalog(
        spark, [*lines, {"table_name": "OUTRA", "column_name": "NUM_CPF"}]
    )
    sample_df = make_fetched_rows(
        spark, [{"NUM_CPF": cpf, "NUM_CEP": " "} for cpf in ["52998224725"] * 3 + ["1"]]
    )
    candidates_df = rule_candidates(annotate_catalog(catalog_df))
    assert collect_tuples(
        sample_coverage(with_availability(candidates_df, sample_df))
    ) == [("loja", 2, 1, 4, 1, 1, 1, 25.0)]

    scorecard_df = schema_scorecard(
        indicators(schema_totals(catalog_df)),
        data_metrics(run_checks(candidates_df, sample_df)),
    )
    assert collect_tuples(scorecard_df) == [
        ("loja", "Completeness", 0.0, 0, 0, 0, 0, None),
        ("loja", "Consistency", 40.0, 1, 3, 4, 1, 75.0),
        ("loja", "Uniqueness", 100.0, 0, 0, 0, 0, None),
    ]


def test_statistics_overflowing_int64_are_null_but_still_scored(spark, shop):
    huge_stats = {
        "owner": "HUGE",
        "num_rows": "9e18",
        "nullable": "Y",
        "num_nulls": "2.25e18",
        "num_distinct": "3.375e18",
    }
    catalog_df = make_catalog(
        spark,
        [
            *build_shop_dictionary_lines(),
            *({**huge_stats, "column_name": name} for name in ("NOM_A", "NOM_B")),
        ],
    )
    totals_df = schema_totals(catalog_df)
    is_huge = F.col("schema_name") == "huge"

    volumes_df = table_volumes(catalog_df).filter(is_huge)
    assert collect_tuples(volumes_df, "cells", "null_cells", "null_percent") == [
        (None, 45 * 10**17, 25.0)
    ]
    assert collect_tuples(
        measures(totals_df).filter("value IS NULL"), "schema_name", "measure"
    ) == [("huge", "MQME018")]
    assert collect_tuples(
        indicators(totals_df).filter("denominator IS NULL"), "indicator", "score"
    ) == [("MQID010", 75.0)]
    two_tables_df = catalog_df.withColumn("table_name", F.col("column_name"))
    assert collect_tuples(volume_rollup(two_tables_df).filter(is_huge)) == [
        ("huge", 2, 2, None)
    ]
    assert collect_tuples(indicators(totals_df).filter(~is_huge)) == collect_tuples(
        indicators(schema_totals(shop))
    )

    metrics_df = data_metrics(
        run_checks(
            rule_candidates(annotate_catalog(catalog_df)), make_fetched_rows(spark, [])
        )
    )
    uniqueness_df = (
        schema_scorecard(indicators(totals_df), metrics_df)
        .filter(is_huge)
        .filter("dimension = 'Uniqueness'")
    )
    assert collect_tuples(
        uniqueness_df, "evaluated_rows", "invalid_rows", "content_score"
    ) == [(None, 675 * 10**16, 50.0)]
