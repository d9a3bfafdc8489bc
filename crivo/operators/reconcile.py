"""Reconcile data dictionary metadata with the actual data in stored tables.

Each function takes the catalog of one schema and that schema's tables keyed by name. Name matching is case-insensitive.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from crivo.functions.data_types import SIZED_TEXT, as_text, has_data_type, stored_column
from crivo.operators.constraints import constraint_list
from crivo.operators.profiling import profile
from crivo.operators.references import with_references
from crivo.runtime.frames import iter_batches, local_frame, union_all, union_in_batches
from crivo.runtime.scratch import materialize
from crivo.runtime.tuning import TABLES_PER_PLAN

_COLUMN = ["table_name", "column_name"]
_STATISTICS = {"num_rows": "rows", "num_nulls": "nulls", "num_distinct": "distinct"}


def statistics_drift(catalog: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's declared and measured statistics, and the count of values exceeding its declared length.

    ``presence`` is BOTH, NOT_STORED (only in the data dictionary) or UNDESCRIBED (only in the stored table).
    """
    index = _TableIndex(catalog, tables)
    length_limit = F.when(has_data_type(*SIZED_TEXT), F.col("data_length")).alias(
        "length_limit"
    )
    deduplicated = index.described.groupBy(*_COLUMN).agg(
        F.min_by(F.struct(*_STATISTICS, length_limit), "line_no").alias("declared")
    )
    declared_stats = materialize(deduplicated)
    limits = (
        declared_stats.join(index.columns, _COLUMN)
        .select(*_COLUMN, "declared.length_limit")
        .collect()
    )
    measured_stats = profile(
        tables,
        length_limits={(table, column): limit for table, column, limit in limits},
    )

    presence = (
        F.when(F.isnull("num_rows"), "NOT_STORED")
        .when(F.isnull("declared"), "UNDESCRIBED")
        .otherwise("BOTH")
    )
    stat_pairs = [
        (
            F.col(f"declared.{name}").alias(f"declared_{label}"),
            F.col(name).alias(f"measured_{label}"),
        )
        for name, label in _STATISTICS.items()
    ]
    return declared_stats.join(measured_stats, _COLUMN, "full").select(
        *_COLUMN,
        presence.alias("presence"),
        *[stat for pair in stat_pairs for stat in pair],
        "overlong_rows",
    )


def check_declared_keys(
    catalog: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and duplicate key values for each declared primary or unique key, including disabled ones.

    Keys that include a column missing from the stored table are skipped.
    """
    index = _TableIndex(catalog, tables)
    keys = materialize(
        constraint_list(index.described)
        .filter(F.col("constraint_type").isin("PRIMARY KEY", "UNIQUE"))
        .join(
            index.columns.withColumn("stored_name", F.col("column_name")),
            _COLUMN,
            "left",
        )
        .groupBy("table_name", F.upper("constraint_name").alias("constraint_name"))
        .agg(
            F.sort_array(F.collect_set("stored_name")).alias("key_columns"),
            F.every(F.isnotnull("stored_name")).alias("whole"),
        )
        .filter("whole")
        .drop("whole")
    )

    def check_uniqueness(table: str, columns: list[str]) -> DataFrame:
        key_cols = [
            stored_column(index.fields[table, name]).alias(f"part_{i}")
            for i, name in enumerate(columns)
        ]
        key_counts = (
            index.tables[table].groupBy(*key_cols).agg(F.count("*").alias("size"))
        )
        all_not_null = " AND ".join(
            f"part_{i} IS NOT NULL" for i in range(len(key_cols))
        )
        return key_counts.withColumn(
            "checked", F.expr(f"if({all_not_null}, size, 0)")
        ).select(
            F.lit(table).alias("table_name"),
            F.lit(columns).alias("key_columns"),
            F.expr("coalesce(sum(size - checked), 0) null_rows"),
            F.expr("coalesce(sum(checked), 0) checked_rows"),
            F.expr("count_if(checked > 0) distinct_keys"),
            F.expr("count_if(checked > 1) repeated_keys"),
            F.expr("coalesce(max(checked), 0) largest_group"),
        )

    metrics_ddl = "null_rows bigint, checked_rows bigint, distinct_keys bigint, repeated_keys bigint, largest_group bigint"
    return _run_constraint_checks(
        keys, ["table_name", "key_columns"], check_uniqueness, metrics_ddl
    )


def find_orphan_references(
    catalog: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orphan rows for each foreign key column whose table and inferred parent table are both in ``tables``."""
    index = _TableIndex(catalog, tables)
    check_key = ["child", "referenced_table", "referenced_column"]
    references = materialize(
        with_references(catalog)
        .filter("is_fk")
        .withColumn("child", F.upper("table_name"))
        .join(
            index.columns.toDF("child", "referenced_column"),
            ["child", "referenced_column"],
        )
        .join(
            index.columns.toDF("referenced_table", "referenced_column"),
            ["referenced_table", "referenced_column"],
        )
        .select("line_no", *_COLUMN, *check_key)
    )

    def count_orphans(child: str, parent: str, column: str) -> DataFrame:
        fields = index.fields[child, column], index.fields[parent, column]
        types_compatible = len({field.dataType for field in fields}) == 1 or all(
            isinstance(field.dataType, NumericType) for field in fields
        )
        child_col, parent_col = map(
            stored_column if types_compatible else as_text, fields
        )
        # Pre-aggregate to one row per value so hot keys cannot skew the join.
        child_counts = (
            index.tables[child]
            .groupBy(child_col.alias("value"))
            .agg(F.count("*").alias("uses"))
        )
        parent_keys = index.tables[parent].select(parent_col.alias("target")).distinct()
        joined = child_counts.join(
            parent_keys, F.col("value") == F.col("target"), "left"
        )
        return joined.withColumn(
            "orphan", F.expr("value IS NOT NULL AND target IS NULL")
        ).select(
            *[
                F.lit(name).alias(label)
                for label, name in zip(check_key, (child, parent, column))
            ],
            F.expr("coalesce(sum(uses) FILTER (WHERE value IS NULL), 0) null_rows"),
            F.expr(
                "coalesce(sum(uses) FILTER (WHERE value IS NOT NULL), 0) checked_rows"
            ),
            F.expr("coalesce(sum(uses) FILTER (WHERE orphan), 0) orphan_rows"),
            F.expr("count_if(orphan) orphan_values"),
        )

    metrics_ddl = "null_rows bigint, checked_rows bigint, orphan_rows bigint, orphan_values bigint"
    return _run_constraint_checks(
        references, check_key, count_orphans, metrics_ddl
    ).drop("child", "referenced_column")


class _TableIndex:
    """Tables and their columns indexed by upper-cased name, with the matching catalog rows."""

    def __init__(self, catalog: DataFrame, tables: Mapping[str, DataFrame]):
        self.tables = {name.upper(): table for name, table in tables.items()}
        self.fields = {
            (name, field.name.upper()): field
            for name, table in self.tables.items()
            for field in table.schema
        }
        column_names = local_frame(
            catalog.sparkSession,
            list(self.fields),
            "table_name string, column_name string",
        )
        self.columns = F.broadcast(column_names)
        normalized_catalog = catalog.withColumns(
            {name: F.upper(name) for name in _COLUMN}
        )
        self.described = normalized_catalog.filter(
            F.col("table_name").isin(list(self.tables))
        )


def _run_constraint_checks(
    constraints: DataFrame,
    check_key: list[str],
    check: Callable[..., DataFrame],
    metrics_ddl: str,
) -> DataFrame:
    """Run ``check`` once per distinct ``check_key`` value and join its single-row result to the constraints.

    Each value gets its own query. Values identify stored columns, so the table schemas bound the number of queries.
    """
    spark = constraints.sparkSession
    check_args = constraints.select(*check_key).distinct()
    empty_result = local_frame(spark, [], f"{check_args.schema.toDDL()}, {metrics_ddl}")
    batches = iter_batches(check_args.collect(), TABLES_PER_PLAN.of(spark))
    results = union_in_batches(
        union_all([empty_result, *(check(*row) for row in batch)]) for batch in batches
    )
    return constraints.join(results, check_key).select(
        *constraints.columns, *empty_result.columns[len(check_key) :]
    )
