"""Build a data dictionary from Spark catalog metadata for the tables in a namespace, without reading table data."""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table

from crivo.errors import AuditInputError
from crivo.operators.profiling import declared_type
from crivo.runtime.frames import run_concurrently, local_frame
from crivo.sources.dictionaries import Dictionary
from crivo.sources.samples import StoredTables

_LINE_SCHEMA = (
    "line_no bigint, schema_name string, owner string, table_name string, column_id int, column_name string, "
    "data_type string, data_length bigint, data_scale bigint, nullable boolean, default_on_null boolean, "
    "constraints string, col_comments string, tab_comments string, num_rows bigint, num_nulls bigint, "
    "num_distinct bigint, avg_col_len bigint"
)

# Labels that DESCRIBE uses for the statistics computed by ANALYZE TABLE.
_COLUMN_STATISTICS = ("num_nulls", "distinct_count", "avg_col_len")
_ROW_COUNT = re.compile(r"(?:\d+ bytes, )?(\d+) rows")


@dataclass(frozen=True)
class Namespace:
    """A namespace's ``tables`` keyed by name, with one data dictionary row per column in ``columns``."""

    name: str
    tables: dict[str, DataFrame]
    columns: list[tuple]

    @property
    def schema_name(self) -> str:
        return re.sub(r"\W+", "_", self.name.upper(), flags=re.ASCII).strip("_").lower()


def read_namespace(spark: SparkSession, name: str) -> Namespace:
    """Read table and view metadata for a namespace, given its SQL name. Raise ``AuditInputError`` if it is missing.

    String columns without a declared length get length 0. If a table has no statistics, they all default to 0. If it
    has a row count, the statistics of unanalyzed columns are null so that they are not mistaken for 0.
    """
    if not spark.catalog.databaseExists(name):
        raise AuditInputError(f"The catalog has no namespace {name}")
    catalog_tables = sorted(
        (table for table in spark.catalog.listTables(name) if not table.isTemporary),
        key=_qualified_name,
    )
    descriptions = run_concurrently(
        spark, [partial(_describe_table, spark, table) for table in catalog_tables]
    )
    tables = {table.name: df for table, (df, _) in zip(catalog_tables, descriptions)}
    return Namespace(
        name, tables, [column for _, columns in descriptions for column in columns]
    )


def build_namespace_dictionary(
    spark: SparkSession, namespaces: list[Namespace]
) -> Dictionary:
    """Build a data dictionary with one schema per namespace. Use ``keep_unknown`` when resolving its types."""
    lines = [
        (line_no, namespace.schema_name, namespace.name, *column)
        for namespace in namespaces
        for line_no, column in enumerate(namespace.columns, start=1)
    ]
    return Dictionary(local_frame(spark, lines, _LINE_SCHEMA))


def to_stored_tables(namespaces: list[Namespace]) -> StoredTables:
    return StoredTables(
        {
            (ns.schema_name, name): table
            for ns in namespaces
            for name, table in ns.tables.items()
        }
    )


def _describe_table(spark: SparkSession, table: Table) -> tuple[DataFrame, list[tuple]]:
    name = _qualified_name(table)
    df = spark.table(name)
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    row_count_matches = (
        _ROW_COUNT.match(value) for label, value, _ in details if label == "Statistics"
    )
    num_rows = next((int(match[1]) for match in row_count_matches if match), 0)

    def get_column_stats(column: str) -> list[int | None]:
        if not num_rows:
            return [0] * len(_COLUMN_STATISTICS)
        stats = dict(
            spark.sql(
                f"DESCRIBE TABLE EXTENDED {name} {_quote_identifier(column)}"
            ).collect()
        )
        return [
            int(stats[label]) if stats.get(label, "").isdigit() else None
            for label in _COLUMN_STATISTICS
        ]

    columns = []
    for column_id, field in enumerate(df.schema, start=1):
        dtype = declared_type(field)
        definition = (
            field.name.upper(),
            dtype.name,
            dtype.length or 0,
            dtype.scale,
            field.nullable,
            False,
            None,
        )
        comments = field.metadata.get("comment"), table.description
        columns.append(
            (
                table.name.upper(),
                column_id,
                *definition,
                *comments,
                num_rows,
                *get_column_stats(field.name),
            )
        )
    return df, columns


def _qualified_name(table: Table) -> str:
    return ".".join(
        map(
            _quote_identifier,
            filter(None, [table.catalog, *(table.namespace or ()), table.name]),
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
