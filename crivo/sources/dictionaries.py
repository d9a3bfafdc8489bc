"""Data dictionary sources: a unified export of all schemas, one CSV file per schema, or profiled tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.errors import AuditInputError
from crivo.functions.names import sanitize_identifier
from crivo.functions.numbers import widen_count
from crivo.operators.catalog import (
    DICTIONARY_COLUMNS,
    EXTRAS,
    KEY_FLAGS,
    REQUIRED_COLUMNS,
    export_lines,
)
from crivo.operators.profiling import as_dictionary, profile
from crivo.runtime import filesystem
from crivo.runtime.frames import with_projection_barrier, named
from crivo.runtime.scratch import materialize
from crivo.sources import csv_syntax
from crivo.sources.csv_trees import (
    read_records,
    read_tree_from_table,
    read_tree_from_folder,
    with_superseded,
)

UNIFIED_FILE = "metadados.csv"
ACCEPTED = "ACCEPTED"

_PER_SCHEMA_FILE = r"(?i)(?:\A|/)metadados_([^/]+)\.csv\z"
_RAW_FIELDS = "_raw_fields"


class Dictionary(NamedTuple):
    """Dictionary ``lines`` ready for ``cast_lines``, plus each file's status if loaded from a CSV tree."""

    lines: DataFrame
    files: DataFrame | None = None


class DictionarySource(Protocol):
    def load(self, spark: SparkSession) -> Dictionary:
        """Load the dictionary, or raise an error explaining why it is not valid audit input."""


@dataclass(frozen=True)
class UnifiedExport:
    """A table that lists the columns of all schemas, with each schema identified by its owner."""

    export: DataFrame

    def load(self, spark: SparkSession) -> Dictionary:
        return Dictionary(export_lines(self.export))


@dataclass(frozen=True)
class DictionaryFiles:
    """``metadados_<schema>.csv`` files stored in a table with ``file_path`` and ``file_bytes``.

    Extra columns vary by file, so each line stores its own in ``extras``, in header order. Those named in
    ``extra_columns`` also become catalog columns.
    """

    files: DataFrame
    extra_columns: Sequence[str] = ()

    def load(self, spark: SparkSession) -> Dictionary:
        return _load_per_schema(read_tree_from_table(self.files), self.extra_columns)

    def digest(self, spark: SparkSession) -> str:
        """Return a hash of all inputs to ``load``. This reads the files but does not parse their fields."""
        return _compute_digest(
            self.files.select("file_path", "file_bytes"), self.extra_columns
        )


@dataclass(frozen=True)
class DictionaryFolder:
    """A folder with ``metadados_<schema>.csv`` files at any depth. A top-level ``metadados.csv`` overrides them all."""

    path: str
    extra_columns: Sequence[str] = ()

    def load(self, spark: SparkSession) -> Dictionary:
        if filesystem.exists(spark, f"{self.path}/{UNIFIED_FILE}"):
            return _load_unified(
                read_tree_from_folder(spark, self.path, only=UNIFIED_FILE)
            )
        return _load_per_schema(
            read_tree_from_folder(spark, self.path), self.extra_columns
        )

    def digest(self, spark: SparkSession) -> str:
        """Return a hash of all inputs to ``load``. See ``DictionaryFiles.digest``."""
        file_name = (
            UNIFIED_FILE
            if filesystem.exists(spark, f"{self.path}/{UNIFIED_FILE}")
            else None
        )
        return _compute_digest(
            read_tree_from_folder(spark, self.path, file_name), self.extra_columns
        )


@dataclass(frozen=True)
class ProfiledTables:
    """Tables with no dictionary export, keyed by name. The dictionary is built by profiling; see ``as_dictionary``."""

    owner: str
    tables: Mapping[str, DataFrame]
    constraints: Mapping[tuple[str, str], str] | None = None
    approximate: bool = False

    def load(self, spark: SparkSession) -> Dictionary:
        profiled_df = as_dictionary(
            profile(self.tables, self.approximate), self.owner, self.constraints
        )
        return Dictionary(export_lines(materialize(profiled_df)))


def _compute_digest(df: DataFrame, extra_columns: Sequence[str]) -> str:
    """Compute a digest that is independent of row order by summing a 128-bit hash of each row."""
    hash_sums = df.agg(
        *(
            F.sum(widen_count(F.xxhash64(F.lit(salt), *df.columns)))
            for salt in ("high", "low")
        )
    ).first()
    return sha256(repr([*hash_sums, *extra_columns]).encode()).hexdigest()


def _load_per_schema(tree_df: DataFrame, extra_columns: Sequence[str]) -> Dictionary:
    suffix = F.nullif(F.regexp_extract("file_path", _PER_SCHEMA_FILE, 1), F.lit(""))
    missing = F.array_except(
        F.lit([name.upper() for name in REQUIRED_COLUMNS]), "header"
    )
    status = (
        F.when(F.isnull("schema_name"), "IGNORED")
        .when(F.col("superseded"), "SUPERSEDED")
        .when(F.col("malformed"), "MALFORMED")
        .when(F.size(missing) > 0, "MISSING_COLUMNS")
        .otherwise(ACCEPTED)
    )
    labeled_df = tree_df.withColumn("schema_name", F.lower(sanitize_identifier(suffix)))
    classified_df = with_superseded(labeled_df, ["schema_name"]).withColumn(
        "status", status
    )

    missing_columns = (
        F.when(F.col("status") == "MISSING_COLUMNS", missing)
        .otherwise(F.array())
        .alias("missing_columns")
    )
    files_df = classified_df.filter("piece_no = 0").select(
        "file_path", "schema_name", "status", missing_columns
    )
    column_to_header = {
        name.lower(): name.upper() for name in (*DICTIONARY_COLUMNS, *extra_columns)
    }
    indexed_df = classified_df.withColumn("extra_places", _extra_column_positions())
    records_df = _read_named_fields(
        indexed_df,
        F.col("status") == ACCEPTED,
        column_to_header,
        carry=["schema_name", "extra_places"],
    )
    lines_df = records_df.select(
        "schema_name",
        F.col("record_no").alias("line_no"),
        *map(named, column_to_header),
        _extract_extras(),
    )
    return Dictionary(
        lines_df, with_projection_barrier(files_df, "status", "missing_columns")
    )


def _extra_column_positions() -> Column:
    """Return each distinct header name that is not a catalog column, with the index of its first occurrence."""
    extra_names = F.array_except(
        "header", F.lit([name.upper() for name in (*DICTIONARY_COLUMNS, *KEY_FLAGS)])
    )
    return F.transform(
        extra_names,
        lambda name: F.struct(name.alias("name"), _header_index(name).alias("place")),
    )


def _extract_extras() -> Column:
    def build_entry(extra: Column) -> Column:
        text = csv_syntax.unquote_field(F.get(_RAW_FIELDS, extra["place"]))
        return F.struct(extra["name"].alias("header_name"), text.alias("field_text"))

    return F.transform("extra_places", build_entry).alias(EXTRAS)


def _header_index(heading: Column) -> Column:
    return (F.array_position("header", heading) - 1).cast("int")


def _load_unified(tree_df: DataFrame) -> Dictionary:
    header, is_malformed = (
        tree_df.filter("piece_no = 0").select("header", "malformed").first()
    )
    if is_malformed:
        raise AuditInputError(
            f"{UNIFIED_FILE} has an unclosed quote, or a record with more fields than its header"
        )
    records_df = _read_named_fields(
        tree_df, F.lit(True), {name.lower(): name for name in header if name}
    )
    line_no = F.col("line_no" if "LINE_NO" in header else "record_no")
    return Dictionary(
        export_lines(
            records_df.withColumn("line_no", line_no).drop("record_no", _RAW_FIELDS)
        )
    )


def _read_named_fields(
    tree_df: DataFrame,
    file_filter: Column,
    column_to_header: Mapping[str, str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read records from files matching ``file_filter``, with one column per entry in ``column_to_header``.

    Duplicate header names resolve to the first occurrence, and missing ones yield null.
    """
    indices = F.transform(F.lit(list(column_to_header.values())), _header_index)
    records_df = read_records(
        tree_df.withColumn("places", indices), file_filter, [*carry, "places"]
    )
    values = F.transform(
        "places", lambda index: csv_syntax.unquote_field(F.get("fields", index))
    )
    columns = [
        F.col("texts")[index].alias(name) for index, name in enumerate(column_to_header)
    ]
    return with_projection_barrier(
        records_df.withColumn("texts", values), "texts"
    ).select(*carry, "record_no", F.col("fields").alias(_RAW_FIELDS), *columns)
