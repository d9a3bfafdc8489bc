"""Convert table data from any source to the long format used by the checks: one row per cell.

This lets a single query plan check thousands of tables with different schemas.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from crivo.functions.data_types import as_text, stored_column
from crivo.functions.names import normalize_name
from crivo.functions.text import or_empty
from crivo.runtime.frames import (
    iter_batches,
    with_projection_barrier,
    local_frame,
    union_all,
)
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import top_n_per_group
from crivo.runtime.tuning import TABLES_PER_PLAN

SAMPLE_KEY = ("scope", "table_key")
CELL_KEY = (*SAMPLE_KEY, "column_key")

FETCHED_ROWS_SCHEMA = (
    "row_seq bigint, owner string, table_name string, fetched_at timestamp_ntz, "
    "cells array<struct<column_name string, cell_text string>>"
)

_SAMPLE_KEY_SCHEMA = "scope string, table_key string"
_POSITION_TYPE = "struct<number double, whole bigint, text string>"
_CELLS_TYPE = "array<struct<column_key string, cell_text string>>"


@dataclass(frozen=True)
class Sample:
    """Sample data for a set of tables. Table and column keys are uppercase names.

    ``checks`` holds the checks that apply to these tables. ``tables`` has ``fetched_rows`` per ``SAMPLE_KEY``.
    ``cells_for`` returns at least the cells required by a subset of the checks, each with its ``CELL_KEY``, the
    untrimmed ``cell_text``, and a ``position`` used to sort examples. A ``columnar`` sample supports column pruning,
    so requesting fewer columns reads less data.
    """

    checks: DataFrame
    tables: DataFrame
    cells_for: Callable[[DataFrame], DataFrame]
    columnar: bool = False


@runtime_checkable
class SampleSource(Protocol):
    """A source of table data for a data audit."""

    def scope(self) -> Column:
        """Return the catalog column that, together with the table name, identifies a table in this source."""

    def inventory(self, spark: SparkSession) -> DataFrame:
        """Return the ``SAMPLE_KEY`` of every table available in this source."""

    def read(self, checks: DataFrame) -> Iterator[Sample]:
        """Yield one or more samples for the columns in ``checks``. A table is never split across samples."""


@dataclass(frozen=True)
class FetchedRows:
    """Rows from multiple tables, stored as strings in a single DataFrame with schema ``FETCHED_ROWS_SCHEMA``."""

    rows: DataFrame

    def scope(self) -> Column:
        return F.col("owner")

    def inventory(self, spark: SparkSession) -> DataFrame:
        return self.keyed().groupBy(*SAMPLE_KEY).agg(F.count("*").alias("fetched_rows"))

    def read(self, checks: DataFrame) -> Iterator[Sample]:
        yield Sample(
            checks, self.inventory(checks.sparkSession), lambda _: self.cells()
        )

    def keyed(self) -> DataFrame:
        keys = {
            "scope": or_empty(normalize_name("owner")),
            "table_key": or_empty(normalize_name("table_name")),
        }
        return self.rows.withColumns(keys).drop("owner", "table_name")

    def cells(self) -> DataFrame:
        """Return one row per cell with a non-null column name, keeping ``fetched_at``. Also supports streams."""
        rows = with_projection_barrier(self.keyed(), *SAMPLE_KEY)
        exploded = rows.select("*", F.posexplode("cells").alias("index", "cell"))
        return exploded.filter(F.isnotnull("cell.column_name")).select(
            *SAMPLE_KEY,
            or_empty(normalize_name("cell.column_name")).alias("column_key"),
            F.struct("row_seq", "index").alias("position"),
            "cell.cell_text",
            "fetched_at",
        )

    def first_rows(self, targets: DataFrame, limit: int = 1000) -> DataFrame:
        """Return the first ``limit`` rows of each table in ``targets``, keeping only cells in its ``scan_columns``."""

        def normalize_column_name(cell: Column) -> Column:
            return cell.withField("column_name", normalize_name(cell["column_name"]))

        top_rows = top_n_per_group(self.keyed(), SAMPLE_KEY, ["row_seq"], limit)
        renamed = top_rows.withColumnsRenamed(
            {"scope": "owner", "table_key": "table_name", "pos": "sample_no"}
        )
        required_cells = F.filter(
            F.transform("cells", normalize_column_name),
            lambda cell: F.array_contains("scan_columns", cell["column_name"]),
        )
        return renamed.join(targets, ["owner", "table_name"]).select(
            "row_seq",
            "owner",
            "table_name",
            "fetched_at",
            "sample_no",
            required_cells.alias("cells"),
        )


@dataclass(frozen=True)
class StoredTables:
    """Full tables in any format, keyed by schema name and table name. Only the columns being checked are read.

    Examples are ordered by each table's first column.
    """

    tables: Mapping[tuple[str, str], DataFrame]

    def scope(self) -> Column:
        return F.col("schema_name")

    def inventory(self, spark: SparkSession) -> DataFrame:
        return local_frame(spark, list(self._keyed()), _SAMPLE_KEY_SCHEMA)

    def read(self, checks: DataFrame) -> Iterator[Sample]:
        for batch in iter_batches(
            self._keyed().items(), TABLES_PER_PLAN.of(checks.sparkSession)
        ):
            yield build_sample_from_tables(dict(batch), checks)

    def described_in(self, catalog: DataFrame) -> DataFrame:
        """Filter the catalog to the rows that describe these tables."""
        join_condition = (self.scope() == F.col("scope")) & (
            F.upper("table_name") == F.col("table_key")
        )
        return catalog.join(
            F.broadcast(self.inventory(catalog.sparkSession)),
            join_condition,
            "left_semi",
        )

    def _keyed(self) -> dict[tuple[str, str], DataFrame]:
        return {
            (schema.lower(), name.upper()): table
            for (schema, name), table in self.tables.items()
        }


def build_sample_from_tables(
    tables: Mapping[tuple[str, str], DataFrame],
    checks: DataFrame,
    read_once: bool = False,
) -> Sample:
    """Build a sample from tables keyed by ``SAMPLE_KEY``. Tables not referenced in ``checks`` are never scanned.

    Rows are counted in a separate scan, which columnar formats serve from file footers. For sources where that scan
    is expensive, ``read_once`` materializes the required columns first.
    """
    spark = checks.sparkSession
    # If column names differ only in case or surrounding whitespace, keep the first column.
    fields = {
        (*key, field.name.strip().upper()): field
        for key, table in tables.items()
        for field in table.schema[::-1]
    }
    table_checks = checks.join(
        F.broadcast(local_frame(spark, list(tables), _SAMPLE_KEY_SCHEMA)),
        list(SAMPLE_KEY),
        "left_semi",
    )
    requested_keys = sorted(
        map(tuple, table_checks.select(*SAMPLE_KEY).distinct().collect())
    )
    available_columns = F.broadcast(
        local_frame(spark, list(fields), f"{_SAMPLE_KEY_SCHEMA}, column_key string")
    )
    empty_df = local_frame(
        spark,
        [],
        f"{_SAMPLE_KEY_SCHEMA}, position {_POSITION_TYPE}, cells {_CELLS_TYPE}",
    )

    def build_projections(
        selected_checks: DataFrame,
    ) -> dict[tuple[str, str], list[Column]]:
        projections = defaultdict(list)
        columns = selected_checks.join(
            available_columns, list(CELL_KEY), "left_semi"
        ).select(*CELL_KEY)
        for scope, table, column in sorted(set(columns.collect())):
            projections[scope, table].append(
                F.struct(F.lit(column), as_text(fields[scope, table, column]))
            )
        return projections

    def scan_tables(projections: Mapping[tuple[str, str], list[Column]]) -> DataFrame:
        scans = (
            tables[key].select(
                *map(F.lit, key),
                _sort_key(tables[key].schema[0]),
                F.array(*cells).cast(_CELLS_TYPE),
            )
            for key, cells in projections.items()
        )
        return union_all([empty_df, *(df.toDF(*empty_df.columns) for df in scans)])

    def read_cells(selected_checks: DataFrame) -> DataFrame:
        source_rows = (
            rows if read_once else scan_tables(build_projections(selected_checks))
        )
        return source_rows.select(*SAMPLE_KEY, "position", F.inline_outer("cells"))

    empty_projections = {key: [] for key in requested_keys}
    rows = (
        materialize(scan_tables(empty_projections | build_projections(table_checks)))
        if read_once
        else scan_tables(empty_projections)
    )
    counts = rows.groupBy(*SAMPLE_KEY).agg(F.count("*").alias("fetched_rows"))
    return Sample(table_checks, counts, read_cells, columnar=not read_once)


def _sort_key(field: StructField) -> Column:
    """Build a sort key that preserves the column's ordering, using a struct type shared by all tables."""
    value, null = stored_column(field), F.lit(None)
    if isinstance(field.dataType, NumericType):
        parts = F.struct(value.cast("double"), value.try_cast("bigint"), null)
    else:
        parts = F.struct(null, null, value.cast("string"))
    return parts.cast(_POSITION_TYPE)
