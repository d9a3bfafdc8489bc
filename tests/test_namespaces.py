"""Tests for auditing namespaces in a live Spark catalog. Table contents are synthetic."""

import json

import pytest

from crivo import cli
from crivo.sources.namespaces import build_namespace_dictionary, read_namespace
from tests.helpers import collect_tuples


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    """Create three namespaces and deliberately corrupt the data files of ``loja.cidade`` and ``quebrado.pessoa``."""
    root = tmp_path_factory.mktemp("catalog")
    statements = f"""
        CREATE NAMESPACE loja LOCATION '{root}/loja'
        CREATE NAMESPACE quebrado LOCATION '{root}/quebrado'
        CREATE NAMESPACE vazio LOCATION '{root}/vazio'
        CREATE TABLE loja.cidade (cod int, nom_cidade varchar(40) COMMENT 'Nome') USING parquet COMMENT 'Cidades'
        INSERT INTO loja.cidade VALUES (1, 'a'), (2, 'a'), (3, 'b'), (4, NULL)
        ANALYZE TABLE loja.cidade COMPUTE STATISTICS FOR ALL COLUMNS
        CREATE TABLE loja.clientes (`vlr.x` decimal(9,2), num_cpf string, nom_cliente char(1)) USING parquet
        INSERT INTO loja.clientes VALUES (2, '1', 'a'), (1, '2', 'a'), (3, '52998224725', 'b')
        ANALYZE TABLE loja.clientes COMPUTE STATISTICS
        CREATE VIEW loja.vw_nome AS SELECT nom_cidade FROM loja.cidade
        CREATE TABLE quebrado.pessoa USING parquet AS SELECT '1' AS num_cpf
    """
    for statement in statements.strip().splitlines():
        spark.sql(statement)
    for file in (
        *root.glob("loja/cidade/*.parquet"),
        *root.glob("quebrado/pessoa/*.parquet"),
    ):
        file.write_bytes(bytes(file.stat().st_size))
    spark.range(1).createOrReplaceTempView("passageira")


def test_dictionary_is_built_from_catalog_metadata_only(spark, catalog):
    dictionary_df = build_namespace_dictionary(
        spark, [read_namespace(spark, "LOJA")]
    ).lines
    metadata_columns = (
        "column_name",
        "data_type",
        "data_length",
        "data_scale",
        "num_rows",
        "num_nulls",
        "num_distinct",
    )
    assert collect_tuples(
        dictionary_df,
        "line_no",
        "table_name",
        *metadata_columns,
        "col_comments",
        "tab_comments",
    ) == [
        (1, "CIDADE", "COD", "NUMBER", 10, 0, 4, 0, 4, None, "Cidades"),
        (2, "CIDADE", "NOM_CIDADE", "VARCHAR2", 40, 0, 4, 1, 2, "Nome", "Cidades"),
        (3, "CLIENTES", "VLR.X", "NUMBER", 9, 2, 3, None, None, None, None),
        (4, "CLIENTES", "NUM_CPF", "VARCHAR2", 0, 0, 3, None, None, None, None),
        (5, "CLIENTES", "NOM_CLIENTE", "CHAR", 1, 0, 3, None, None, None, None),
        (6, "VW_NOME", "NOM_CIDADE", "VARCHAR2", 40, 0, 0, 0, 0, "Nome", None),
    ]


def test_cli_fails_on_unknown_namespace(spark, tmp_path):
    job_file = tmp_path / "job.json"
    job_file.write_text(
        json.dumps({"namespaces": ["not a name"], "output": str(tmp_path)})
    )
    assert (
        cli.main(["namespace-audit", str(job_file)], spark) == cli.EXIT_FAILED_SCHEMAS
    )
