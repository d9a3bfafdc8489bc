import pytest
from pyspark.sql import functions as F

from crivo.errors import MissingColumnsError, NoValidOwnerError
from crivo.operators.catalog import exclude_tables, normalize_export
from crivo.operators.issues import issues_for_codes
from crivo.operators.rules import PLURAL_TABLE
from crivo.operators.suggestions import with_suggestions
from tests.helpers import make_catalog, make_export, collect_tuples


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="num_rows, constraints"):
        normalize_export(
            make_export(spark, [{}]).drop("constraints", "num_rows", "col_comments")
        )


def test_export_without_valid_owner_raises(spark):
    with pytest.raises(NoValidOwnerError):
        make_catalog(spark, [{"owner": None}, {"owner": "\xa0"}, {"owner": " NaN"}])


def test_headers_are_normalized_and_extra_columns_pass_through(spark):
    extras = {
        " Density": F.lit("0.1"),
        "Nota.Local ": F.lit("x"),
        "IS_PK": F.lit("Y"),
        "COLUMN_ID": F.lit("3.0"),
    }
    export_df = (
        make_export(spark, [{}])
        .drop("num_nulls")
        .withColumnRenamed("owner", " OWNER ")
        .withColumns(extras)
    )
    (row,) = normalize_export(export_df).collect()
    assert (row["nota.local"], row.is_pk, row.num_nulls) == ("x", False, 0)
    assert "density" not in row and "column_id" not in row

    (row,) = normalize_export(
        export_df, drop_columns=["NOTA.LOCAL", "unheard_of"]
    ).collect()
    assert (row.density, row.column_id) == ("0.1", 3) and "nota.local" not in row


def test_missing_line_numbers_fall_back_to_column_id_order(spark):
    export_df = make_export(spark, [{"column_name": name} for name in "ABC"])
    unnumbered_df = export_df.withColumn(
        "column_id", (12 - F.col("line_no")).cast("string")
    ).drop("line_no")
    assert [
        row.column_name
        for row in normalize_export(unnumbered_df).orderBy("line_no").collect()
    ] == ["C", "B", "A"]


def test_keep_unknown_parses_row_counts_from_alternate_formats_and_columns(spark):
    export_df = make_export(
        spark, [{"num_rows": "1.234.567"}, {"num_rows": "?"}]
    ).withColumn("table_rows", F.lit("9"))
    assert collect_tuples(normalize_export(export_df), "num_rows") == [(0,), (0,)]
    assert collect_tuples(
        normalize_export(export_df, keep_unknown=True), "num_rows"
    ) == [(1234567,), (9,)]


@pytest.mark.parametrize(
    ("patterns", "dropped"),
    [
        ([], set()),
        ([None, "", "LOJA.", "%", "*"], set()),
        ([" temp "], {"CONTEMPLADO"}),
        (["loja . rupd$", "RH.CONTEMPLADO"], {"RUPD$_A"}),
        (["*._V1.2"], {"guia_v1.2"}),
    ],
)
def test_exclusion_patterns_match_literal_substrings(spark, patterns, dropped):
    names = {"CONTEMPLADO", "RUPD$_A", "guia_v1.2", "GUIA_V1X2"}
    filtered_df = exclude_tables(
        make_catalog(spark, [{"table_name": name} for name in names]), patterns
    )
    assert {
        name for (name,) in collect_tuples(filtered_df, "table_name")
    } == names - dropped


def test_scales_to_50k_exclusion_patterns_and_plurals(spark, either_route):
    ids_df = spark.range(50_000)
    names = ("A_T49999_B", "A_T50000_B", "U7_", "U8_", "X_W49999S")
    catalog_df = make_catalog(spark, [{"table_name": name} for name in names])
    global_pattern_sql = "'t' || id || '_'"
    owner_pattern_sql = "if(id = 7, 'loja', 'O' || id) || '.U' || id"
    patterns_df = ids_df.selectExpr(
        f"explode(array({global_pattern_sql}, {owner_pattern_sql})) exclusion"
    )
    filtered_df = exclude_tables(catalog_df, patterns_df)
    assert collect_tuples(filtered_df, "table_name") == [
        ("A_T50000_B",),
        ("U8_",),
        ("X_W49999S",),
    ]

    plurals_df = ids_df.selectExpr(
        "'W' || id || 'S' plural_word", "'V' || id singular_word"
    )
    suggestions_df = with_suggestions(
        issues_for_codes(filtered_df, [PLURAL_TABLE]), irregular_plurals=plurals_df
    )
    assert collect_tuples(suggestions_df, "suggested_value") == [("X_V49999",)]
