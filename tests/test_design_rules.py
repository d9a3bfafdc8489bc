"""Tests for design rules, measures, table context and suggestions, with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from crivo.errors import AuditInputError
from crivo.operators.candidates import (
    SampleQuery,
    annotate_catalog,
    rule_candidates,
    scan_targets,
)
from crivo.operators.context import table_context
from crivo.operators.issues import column_issues, design_issues, issues_for_codes
from crivo.operators.measures import (
    indicators,
    measures,
    measures_with_tables,
    schema_totals,
    table_volumes,
)
from crivo.operators.references import with_references
from crivo.operators.rules import Rule
from crivo.operators.suggestions import ddl_statements, with_suggestions
from crivo.settings import LengthConvention, RuleSettings
from tests.helpers import make_catalog, collect_tuples
from tests.shop import HISTORY_TABLE, LONG_COLUMN, build_shop_dictionary_lines


@pytest.fixture(scope="module")
def shop(spark):
    return make_catalog(spark, build_shop_dictionary_lines())


def test_rules_report_expected_issues_and_suggestions(shop):
    actual = collect_tuples(
        with_suggestions(design_issues(shop)),
        "rule",
        "table_name",
        "column_name",
        "suggested_value",
    )
    assert actual == [
        ("MQME008", "CLIENTE", "DSC_EMAIL", ""),
        ("MQME008", "PEDIDOS", "DAT_PEDIDO", ""),
        ("MQME009", "PEDIDOS", "SEQ_PEDIDO", "PK_PEDIDOS_SEQ_PEDIDO"),
        ("MQME010", "PEDIDOS", "COD_CLIENTE", "FK_PEDIDOS_COD_CLIENTE"),
        ("MQME011", "PEDIDOS", "COD_EXTERNO", "PEDIDOS_COD_EXTERNO_UK"),
        ("MQME012", "PEDIDOS", "", "PEDIDO"),
        ("MQME013", HISTORY_TABLE, "", "HIS_SIT_DOC_FISCAL"),
        ("MQME014", "CLIENTE", "FLG_ATIVO", "DSC_ATIVO"),
        ("MQME014", HISTORY_TABLE, LONG_COLUMN, f"TXT_{LONG_COLUMN}"),
        ("MQME015", HISTORY_TABLE, LONG_COLUMN, "DSC_CAT_PRO_ORIGEM"),
        ("MQME020", "PEDIDOS", "QTD_ITEM", "0"),
        ("MQME021", "PEDIDOS", "QTD_ITEM", "0"),
        ("MQME027", "PEDIDOS", "", ""),
        ("MQRL011", HISTORY_TABLE, "", ""),
        ("MQRL012", HISTORY_TABLE, "", ""),
        ("MQRL013", "CLIENTE", "DSC_EMAIL", ""),
        ("MQRL014", "CLIENTE", "DSC_EMAIL", ""),
        ("MQRL014", "CLIENTE", "FLG_ATIVO", ""),
        ("MQRL014", HISTORY_TABLE, "VLR_TOTAL", ""),
        ("MQRL014", "PEDIDOS", "COD_EXTERNO", ""),
        ("MQRL014", "PEDIDOS", "DAT_PEDIDO", ""),
        ("MQRL014", "PEDIDOS", "QTD_ITEM", ""),
    ]


def test_measures_and_indicators(shop):
    totals_df = schema_totals(shop)
    counts = [
        count for _, count in collect_tuples(measures(totals_df), "measure", "value")
    ]
    assert counts == [3, 13, 2, 1, 2, 8, 4, 1100, 5500, 70, 1, 5, 1, 9, 6, 1]
    scores = " ".join(
        value
        for _, value in collect_tuples(indicators(totals_df), "indicator", "value")
    )
    assert (
        scores
        == "66.67 66.67 84.62 92.31 84.62 50.00 0.00 50.00 92.31 98.73 66.67 80.00 33.33 66.67"
    )


def test_per_table_measures(shop):
    measures_df = measures_with_tables(schema_totals(shop), table_volumes(shop))
    assert measures_df.count() == 16 + 2 * 3
    assert collect_tuples(
        measures_df.filter("table_name = 'CLIENTE'"), "measure", "description", "value"
    ) == [
        ("MQME007", "Rows of CLIENTE", "100"),
        ("MQME019", "Share of null cells in CLIENTE", "4.00"),
    ]


def test_overflow_nulls_totals_only_for_affected_schema(spark):
    overflow_lines = [
        {"owner": "X", "column_name": name, "num_rows": 2**63 - 1} for name in "AB"
    ]
    cell_counts_df = measures(
        schema_totals(
            make_catalog(spark, overflow_lines + build_shop_dictionary_lines())
        )
    ).filter("measure = 'MQME018'")
    assert collect_tuples(cell_counts_df, "schema_name", "value") == [
        ("loja", 5500),
        ("x", None),
    ]


def test_table_context(shop):
    tables = {
        row.table_name: row for row in table_context(with_references(shop)).collect()
    }
    assert [
        tables[name].table_role for name in ("CLIENTE", "PEDIDOS", HISTORY_TABLE)
    ] == ["referencia", "transacao", "log"]
    orders = tables["PEDIDOS"]
    assert orders.related_tables == ["CLIENTE"]
    assert orders.main_columns == [
        "SEQ_PEDIDO",
        "COD_CLIENTE",
        "COD_EXTERNO",
        "DAT_PEDIDO",
        "QTD_ITEM",
    ]
    assert orders.keywords == ["PEDIDO", "CLIENTE", "ITEM", "EXTERNO"]


@pytest.mark.parametrize(
    ("query", "text"),
    [
        (SampleQuery(), "SELECT * FROM LOJA.CLIENTE FETCH FIRST 1000 ROWS ONLY"),
        (SampleQuery(50, "postgres"), "SELECT * FROM LOJA.CLIENTE LIMIT 50"),
        (
            SampleQuery(5, template="SELECT TOP {limit} * FROM {table} -- 5%"),
            "SELECT TOP 5 * FROM CLIENTE -- 5%",
        ),
    ],
)
def test_scan_targets_use_query_template(shop, query, text):
    targets_df = scan_targets(rule_candidates(annotate_catalog(shop)), query).filter(
        "table_name = 'CLIENTE'"
    )
    assert collect_tuples(targets_df, "scan_columns", "sample_query") == [
        (["DSC_EMAIL", "NUM_CPF"], text)
    ]
    assert query.text("LOJA", "CLIENTE") == text


def test_unknown_template_placeholder_raises():
    with pytest.raises(AuditInputError, match="tabela"):
        SampleQuery(template="SELECT * FROM {tabela}")


def test_ddl_is_generated_only_for_oracle(shop):
    suggestions_df = with_suggestions(issues_for_codes(shop, ["MQME012", "MQME020"]))
    assert collect_tuples(ddl_statements(suggestions_df, " Oracle "), "ddl") == [
        ("ALTER TABLE LOJA.PEDIDOS RENAME TO PEDIDO;",)
    ]
    assert ddl_statements(suggestions_df, "postgres").count() == 0


def test_custom_rules_accept_sql_or_column_predicates_and_ignore_nulls(shop):
    rules = [
        Rule("A", "Generated name", "constraints LIKE 'SYS%'"),
        Rule("B", "Wide", F.col("data_length") > 1000),
    ]
    assert collect_tuples(column_issues(shop, rules), "rule", "column_name") == [
        ("A", "SEQ_PEDIDO"),
        ("B", LONG_COLUMN),
    ]
    empty_df = column_issues(shop, [])
    assert (
        empty_df.count() == 0 and empty_df.dtypes == column_issues(shop, rules).dtypes
    )


def test_settings_apply_to_rules_suggestions_and_indicators(shop):
    settings = RuleSettings.from_mapping(
        {
            "max_table_name_length": 10,
            "primary_key_prefix": "SYS_",
            "length_conventions": [{"token": "CPF", "lengths": [14]}],
            "disabled_rules": ["MQME014", "MQME027"],
        }
    )
    assert settings.length_conventions == (LengthConvention("CPF", (14,)),)
    issues_df = with_suggestions(design_issues(shop, settings), settings)
    actual = set(collect_tuples(issues_df, "rule", "expected", "suggested_value"))
    assert {
        ("MQME013", "10", "HIS_SIT_DO"),
        ("MQME009", "", "SYS_CLIENTE_COD_CLIENTE"),
        ("MQRL014", "CHAR/VARCHAR2 length 14", ""),
    } <= actual
    assert not {"MQME014", "MQME027"} & {rule for rule, _, _ in actual}
    scores = dict(
        collect_tuples(indicators(schema_totals(shop, settings)), "indicator", "value")
    )
    assert scores["MQID003"] == scores["MQID014"] == "100.00"


def test_unknown_setting_raises():
    with pytest.raises(AuditInputError, match="max_len"):
        RuleSettings.from_mapping({"max_len": 3})


@pytest.mark.parametrize(
    ("keep_unknown", "flagged"), [(False, ["FLG_A", "NUM_CPF"]), (True, ["QTD_A"])]
)
def test_unknown_size_defaults_to_zero_unless_keep_unknown_is_set(
    spark, keep_unknown, flagged
):
    lines = [
        {"column_name": "FLG_A"},
        {"column_name": "NUM_CPF"},
        {"column_name": "QTD_A", "data_type": "NUMBER"},
    ]
    issues_df = issues_for_codes(
        make_catalog(spark, lines, keep_unknown=keep_unknown), ["MQRL014"]
    )
    assert collect_tuples(issues_df, "column_name") == [(name,) for name in flagged]
