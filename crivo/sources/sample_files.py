"""Read table samples from CSV files laid out as ``<schema>/[prefix]<table>.csv``. All values are kept as strings."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.functions.names import sanitize_identifier
from crivo.functions.text import build_alternation
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import lookup_join
from crivo.sources import csv_syntax
from crivo.sources.csv_trees import (
    read_records,
    record_count,
    read_tree_from_table,
    read_tree_from_folder,
    with_superseded,
)
from crivo.sources.dictionaries import ACCEPTED
from crivo.sources.samples import SAMPLE_KEY, Sample

# Optional prefixes before the table name in a file name.
FILE_PREFIXES = ("sample_", "samples_", "amostra_", "dados_", "data_")

_SAMPLE_FILE = rf"(?i)(?:\A|/)([^/]*)/(?!metadados_){build_alternation(FILE_PREFIXES)}?([^/]*)\.csv\z"


def with_sample_names(files: DataFrame) -> DataFrame:
    """Add ``schema_name`` and ``table_name`` parsed from ``file_path``, and an initial ``status``: IGNORED if either
    name is missing, SUPERSEDED if another path for the same table sorts later, otherwise ACCEPTED.
    """
    folder, stem = (
        sanitize_identifier(F.upper(F.regexp_extract("file_path", _SAMPLE_FILE, group)))
        for group in (1, 2)
    )
    with_names = files.withColumns({"schema_name": F.lower(folder), "table_name": stem})
    status = (
        F.when(F.expr("schema_name = '' OR table_name = ''"), "IGNORED")
        .when(F.col("superseded"), "SUPERSEDED")
        .otherwise(ACCEPTED)
    )
    return (
        with_superseded(with_names, ["schema_name", "table_name"])
        .withColumn("status", status)
        .drop("superseded")
    )


class SampleFiles:
    """A sample source over a CSV tree.

    ``files`` lists every file with its schema, table, number of ``records`` and ``status``: ACCEPTED, or IGNORED,
    SUPERSEDED or MALFORMED for the files that give no cells.
    """

    def __init__(self, tree: DataFrame):
        self._tree = tree
        status = F.when(
            (F.col("status") == ACCEPTED) & F.col("malformed"), "MALFORMED"
        ).otherwise(F.col("status"))
        self.files = materialize(
            with_sample_names(tree)
            .withColumn("status", status)
            .groupBy("file_path", "schema_name", "table_name", "status")
            .agg(
                F.sum(F.when(F.col("status") == ACCEPTED, record_count())).alias(
                    "records"
                )
            )
        )

    @classmethod
    def from_table(cls, files: DataFrame) -> SampleFiles:
        """Create a source from a DataFrame with ``file_path`` and ``file_bytes`` columns."""
        return cls(read_tree_from_table(files))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> SampleFiles:
        return cls(read_tree_from_folder(spark, folder))

    def scope(self) -> Column:
        return F.col("schema_name")

    def inventory(self, spark: SparkSession) -> DataFrame:
        return self._loaded().drop("file_path")

    def read(self, checks: DataFrame) -> Iterator[Sample]:
        def read_cells(selected_checks: DataFrame) -> DataFrame:
            return self._cells(
                self._loaded().join(selected_checks, list(SAMPLE_KEY), "left_semi")
            )

        yield Sample(checks, self.inventory(checks.sparkSession), read_cells)

    def cells(self) -> DataFrame:
        """Return one row per record and distinct header name in accepted files. ``position`` is the record number."""
        return self._cells(self._loaded())

    def _loaded(self) -> DataFrame:
        non_empty = self.files.filter("records > 0")
        return non_empty.selectExpr(
            "file_path",
            "schema_name scope",
            "table_name table_key",
            "records fetched_rows",
        )

    def _cells(self, files: DataFrame) -> DataFrame:
        def locate_column(name: Column) -> Column:
            return F.struct(
                name.alias("column_key"),
                (F.array_position("header", name) - 1).cast("int").alias("place"),
            )

        chunks = lookup_join(
            self._tree, files.select("file_path", *SAMPLE_KEY), ["file_path"], "inner"
        )
        with_layout = chunks.withColumn(
            "layout", F.transform(F.array_distinct("header"), locate_column)
        )
        records = read_records(with_layout, F.lit(True), [*SAMPLE_KEY, "layout"])
        return records.select("*", F.inline_outer("layout")).select(
            *SAMPLE_KEY,
            F.col("record_no").alias("position"),
            "column_key",
            csv_syntax.unquote_field(F.get("fields", F.col("place"))).alias(
                "cell_text"
            ),
        )
