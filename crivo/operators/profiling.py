"""Profile stored tables so they can be audited without a data dictionary export."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
    YearMonthIntervalType,
)

from crivo.errors import AuditInputError
from crivo.functions.data_types import stored_column
from crivo.functions.text import fingerprint
from crivo.operators.redundancy import distinct_sketch
from crivo.runtime.frames import iter_batches, local_frame, union_all, union_in_batches
from crivo.runtime.skew import sketch_merge_salt
from crivo.runtime.tuning import TABLES_PER_PLAN


class DeclaredType(NamedTuple):
    """A column type as declared in a data dictionary. A length of ``None`` means the maximum observed length."""

    name: str
    length: int | None = 0
    scale: int = 0


# Maps Spark types to the data dictionary types used by the design rules.
DECLARED_TYPES = {
    StringType: DeclaredType("VARCHAR2", None),
    BooleanType: DeclaredType("NUMBER", 1),
    ByteType: DeclaredType("NUMBER", 3),
    ShortType: DeclaredType("NUMBER", 5),
    IntegerType: DeclaredType("NUMBER", 10),
    LongType: DeclaredType("NUMBER", 19),
    FloatType: DeclaredType("BINARY_FLOAT"),
    DoubleType: DeclaredType("BINARY_DOUBLE"),
    TimestampNTZType: DeclaredType("TIMESTAMP"),
    BinaryType: DeclaredType("BLOB"),
    DayTimeIntervalType: DeclaredType("INTERVAL"),
    YearMonthIntervalType: DeclaredType("INTERVAL"),
}

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_DESCRIPTION_SCHEMA = (
    "line_no bigint, table_name string, column_id int, column_name string, data_type string, data_length bigint, "
    "data_scale bigint, nullable boolean, col_comments string, is_nested boolean, has_limit boolean"
)


class _StoredColumn(NamedTuple):
    line_no: int
    field: StructField
    length_limit: int | None

    @property
    def length(self) -> Column:
        is_string = isinstance(self.field.dataType, StringType)
        return (F.length(stored_column(self.field)) if is_string else F.lit(None)).cast(
            "bigint"
        )

    @property
    def overlong(self) -> Column:
        return self.length > F.lit(self.length_limit)

    @property
    def comparable(self) -> Column:
        """The value, normalized so string equality matches value equality. Nested values retain only nullness."""
        value = stored_column(self.field)
        data_type = self.field.dataType
        if isinstance(data_type, _NESTED_TYPES):
            return F.when(value.isNotNull(), "")
        if isinstance(data_type, (FloatType, DoubleType)):
            return F.when(value == 0, 0.0).otherwise(value)
        if isinstance(data_type, TimestampType):
            return F.unix_micros(value)
        return value


def declared_type(field: StructField) -> DeclaredType:
    data_type = field.dataType
    # Spark reads CHAR(n) and VARCHAR(n) as strings, and keeps the declared type in the field's metadata.
    type_name, _, length = (
        field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "").rstrip(")").partition("(")
    )
    if type_name in ("char", "varchar"):
        return DeclaredType("CHAR" if type_name == "char" else "VARCHAR2", int(length))
    if isinstance(data_type, DecimalType):
        return DeclaredType("NUMBER", data_type.precision, data_type.scale)
    return DECLARED_TYPES.get(
        type(data_type), DeclaredType(data_type.typeName().upper())
    )


def profile(
    tables: Mapping[str, DataFrame],
    approximate: bool = False,
    length_limits: Mapping[tuple[str, str], int] | None = None,
) -> DataFrame:
    """Return one row per column with its type and statistics, scanning each table once. Names are upper-cased.

    Exact distinct counts shuffle at most 32 bytes per distinct value; ``approximate`` counts shuffle only sketches.
    ``overlong_rows`` counts strings longer than the column's entry in ``length_limits``, and is null if it has none.
    """
    if not tables:
        raise AuditInputError("There are no tables to profile")
    spark = next(iter(tables.values())).sparkSession
    metadata_rows, scans = [], []
    for name, table in sorted(
        ((name.upper(), table) for name, table in tables.items()),
        key=lambda pair: pair[0],
    ):
        columns = []
        for column_id, field in enumerate(table.schema, start=1):
            is_string = isinstance(field.dataType, StringType)
            limit = (
                (length_limits or {}).get((name, field.name.upper()))
                if is_string
                else None
            )
            columns.append(_StoredColumn(len(metadata_rows) + 1, field, limit))
            metadata_rows.append(
                (
                    columns[-1].line_no,
                    name,
                    column_id,
                    field.name.upper(),
                    *declared_type(field),
                    field.nullable,
                    field.metadata.get("comment"),
                    isinstance(field.dataType, _NESTED_TYPES),
                    limit is not None,
                )
            )
        scans.append((table, columns))

    compute_stats = _estimated_statistics if approximate else _exact_statistics
    statistics = union_in_batches(
        compute_stats(batch) for batch in iter_batches(scans, TABLES_PER_PLAN.of(spark))
    )
    column_profiles = local_frame(spark, metadata_rows, _DESCRIPTION_SCHEMA).join(
        statistics, "line_no", "left"
    )
    return column_profiles.fillna(
        0, ["num_rows", "num_values", "num_distinct", "overlong_rows"]
    ).select(
        "line_no",
        "table_name",
        "column_id",
        "column_name",
        "data_type",
        F.coalesce("data_length", "longest", F.lit(0)).alias("data_length"),
        "data_scale",
        "nullable",
        "col_comments",
        "num_rows",
        (F.col("num_rows") - F.col("num_values")).alias("num_nulls"),
        F.when(~F.col("is_nested"), F.least("num_distinct", "num_values")).alias(
            "num_distinct"
        ),
        F.try_divide("characters", "num_values").alias("avg_col_len"),
        F.when(F.col("has_limit"), F.col("overlong_rows")).alias("overlong_rows"),
    )


def as_dictionary(
    column_profiles: DataFrame,
    owner: str,
    constraints: Mapping[tuple[str, str], str] | None = None,
    table_comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert column profiles to the data dictionary export format accepted by all audits.

    Spark tables declare no keys, so the caller supplies the ``constraints`` text for each constrained (table, column).
    """
    spark = column_profiles.sparkSession
    key_rows = [
        (table.upper(), column.upper(), text)
        for (table, column), text in (constraints or {}).items()
    ]
    comment_rows = [
        (table.upper(), text) for table, text in (table_comments or {}).items()
    ]
    keys = local_frame(
        spark, key_rows, "table_name string, column_name string, constraints string"
    )
    comments = local_frame(
        spark, comment_rows, "table_name string, tab_comments string"
    )
    enriched = column_profiles.join(keys, ["table_name", "column_name"], "left").join(
        comments, "table_name", "left"
    )
    return enriched.withColumns(
        {"owner": F.lit(owner), "default_on_null": F.lit(False)}
    ).drop("overlong_rows")


def _exact_statistics(scans: list[tuple[DataFrame, list[_StoredColumn]]]) -> DataFrame:
    def build_value_struct(column: _StoredColumn) -> Column:
        return F.struct(
            F.lit(column.line_no).alias("line_no"),
            column.comparable.cast("string").alias("text"),
            column.length.alias("length"),
            F.lit(column.length_limit).cast("bigint").alias("length_limit"),
        )

    unpivoted = union_all(
        df.select(F.inline(F.array(*map(build_value_struct, columns))))
        for df, columns in scans
    )
    is_too_long = (F.col("length") > F.col("length_limit")).alias("overlong")
    value_counts = unpivoted.groupBy(
        "line_no", fingerprint(F.col("text")).alias("value"), "length", is_too_long
    ).count()
    occurrences = F.col("count")
    return value_counts.groupBy("line_no").agg(
        F.sum(occurrences).alias("num_rows"),
        F.sum(F.when(F.isnotnull("value"), occurrences)).alias("num_values"),
        F.count("value").alias("num_distinct"),
        F.max("length").alias("longest"),
        F.sum(F.col("length") * occurrences).alias("characters"),
        F.sum(F.when(F.col("overlong"), occurrences)).alias("overlong_rows"),
    )


def _estimated_statistics(
    scans: list[tuple[DataFrame, list[_StoredColumn]]],
) -> DataFrame:
    def summarize_column(column: _StoredColumn) -> Column:
        return F.struct(
            F.lit(column.line_no).alias("line_no"),
            F.count("*").alias("num_rows"),
            F.count(column.comparable).alias("num_values"),
            distinct_sketch(column.comparable).alias("sketch"),
            F.max(column.length).alias("longest"),
            F.sum(column.length).alias("characters"),
            F.count_if(column.overlong).alias("overlong_rows"),
        )

    partial_stats = union_all(
        df.groupBy(sketch_merge_salt()).agg(
            F.array(*map(summarize_column, columns)).alias("columns")
        )
        for df, columns in scans
    )
    return (
        partial_stats.select(F.inline_outer("columns"))
        .groupBy("line_no")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("num_rows", "num_values", "characters", "overlong_rows")
            ],
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("num_distinct"),
            F.max("longest").alias("longest"),
        )
    )
