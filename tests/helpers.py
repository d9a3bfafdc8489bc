"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from crivo.operators.catalog import DICTIONARY_COLUMNS, normalize_export
from crivo.runtime.frames import local_frame
from crivo.runtime.tuning import session_settings
from crivo.sources.samples import FETCHED_ROWS_SCHEMA, FetchedRows

DEFAULT_EXPORT_LINE = {
    "owner": "LOJA",
    "table_name": "CLIENTE",
    "column_name": "NOM_CLIENTE",
    "data_type": "VARCHAR2",
}


def make_export(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    """Build a data dictionary export in line order. Missing fields default to ``DEFAULT_EXPORT_LINE``, then null."""
    merged_lines = [{**DEFAULT_EXPORT_LINE, **line} for line in lines]
    rows = [
        (
            line_no,
            *(
                None if line.get(name) is None else str(line[name])
                for name in DICTIONARY_COLUMNS
            ),
        )
        for line_no, line in enumerate(merged_lines, start=1)
    ]
    return local_frame(
        spark,
        rows,
        "line_no bigint, " + ", ".join(f"{name} string" for name in DICTIONARY_COLUMNS),
    )


def make_catalog(spark: SparkSession, lines: Iterable[Mapping], **options) -> DataFrame:
    return normalize_export(make_export(spark, lines), **options)


def make_fetched_rows(spark: SparkSession, rows: Iterable[Mapping]) -> FetchedRows:
    """Build fetched rows for the ``DEFAULT_EXPORT_LINE`` table from mappings of column name to string value."""
    table_key = (DEFAULT_EXPORT_LINE["owner"], DEFAULT_EXPORT_LINE["table_name"])
    records = [
        (row_index, *table_key, None, list(row.items()))
        for row_index, row in enumerate(rows)
    ]
    return FetchedRows(local_frame(spark, records, FETCHED_ROWS_SCHEMA))


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def get_executed_plan(df: DataFrame) -> str:
    with session_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def connect_duckdb(warehouse_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the warehouse directory."""
    connection = duckdb.connect()
    for path in Path(warehouse_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    result = connection.execute(sql)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, ignoring order. Doubles are compared to 12 significant digits."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} lacking: {missing[:2]}"


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted((name, _normalize_value(item)) for name, item in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
