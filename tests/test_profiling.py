import pytest
from pyspark.sql import functions as F

from crivo.operators.catalog import normalize_export
from crivo.operators.profiling import as_dictionary, profile
from crivo.queries import sql
from tests.helpers import collect_tuples

ORACLE_TYPE_MAPPING = {
    "VARCHAR": ("VARCHAR2", "coalesce(max(length({0})), 0)"),
    "BIGINT": ("NUMBER", "19"),
    "INTEGER": ("NUMBER", "10"),
    "DOUBLE": ("BINARY_DOUBLE", "0"),
    "TIMESTAMP": ("TIMESTAMP", "0"),
    "FLOAT[]": ("ARRAY", "0"),
}


@pytest.mark.parametrize("approximate", [False, True])
def test_profile_compares_raw_values(spark, approximate):
    df = spark.sql("""SELECT * FROM VALUES
            ('a', 0D, X'FF', array(1), true), ('A', double('-0'), X'FE', array(1), true),
            ('', double('NaN'), X'', NULL, false), ('😀 ', double('NaN'), NULL, array(), NULL),
            (NULL, NULL, X'FF', NULL, NULL) AS t(text, `a.b`, bytes, list, flag)""")
    profile_df = profile({"t": df, "empty": df.select("text").limit(0)}, approximate)
    stats_columns = (
        "table_name",
        "column_name",
        "data_type",
        "data_length",
        "num_rows",
        "num_nulls",
        "num_distinct",
    )
    assert collect_tuples(profile_df, *stats_columns, "avg_col_len") == [
        ("EMPTY", "TEXT", "VARCHAR2", 0, 0, 0, 0, None),
        ("T", "A.B", "BINARY_DOUBLE", 0, 5, 1, 2, None),
        ("T", "BYTES", "BLOB", 0, 5, 1, 3, None),
        ("T", "FLAG", "NUMBER", 1, 5, 2, 2, None),
        ("T", "LIST", "ARRAY", 0, 5, 2, None, None),
        ("T", "TEXT", "VARCHAR2", 2, 5, 1, 4, 1.0),
    ]


def test_declared_lengths_comments_and_keys_propagate_to_catalog(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE towns (uf CHAR(2) COMMENT 'Estado', nome VARCHAR(80)) USING parquet LOCATION '{tmp_path}'"
    )
    constraints = {("towns", "uf"): "PK_T (PRIMARY KEY, ENABLED)"}
    dictionary_df = as_dictionary(
        profile({"towns": spark.table("towns")}),
        "Geo",
        constraints,
        {"towns": "Cidades"},
    )
    catalog_df = normalize_export(dictionary_df).withColumn(
        "type", F.concat("data_type", F.lit(" "), "data_length")
    )
    assert collect_tuples(
        catalog_df,
        "schema_name",
        "column_name",
        "type",
        "is_pk",
        "col_comments",
        "tab_comments",
    ) == [
        ("geo", "NOME", "VARCHAR2 80", False, None, "Cidades"),
        ("geo", "UF", "CHAR 2", True, "Estado", "Cidades"),
    ]
