"""Row-level format checks: flag failing rows and aggregate failures by group."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.functions.numbers import percent_valid
from crivo.operators.conformity import ColumnCheck, validate_columns
from crivo.runtime.frames import with_projection_barrier


def with_failed_columns(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Add ``failed_columns``: the checked columns whose value is evaluable and invalid, in the order of the checks."""
    failed_columns = [
        F.when(~F.col("verdicts")[index], check.column)
        for index, check in enumerate(checks)
    ]
    validated_df = with_projection_barrier(validate_columns(df, checks), "verdicts")
    return validated_df.withColumn(
        "failed_columns", F.array_compact(F.array(*failed_columns))
    ).drop("verdicts")


def conformity_by(
    df: DataFrame, group_col: str, row_key: str, checks: Sequence[ColumnCheck]
) -> DataFrame:
    """Aggregate row and value counts, failures, the score and the most frequently failing column by ``group_col``.

    Rows that share a ``row_key`` are duplicates and count once. Validation runs before deduplication so that only
    the check results are shuffled, not the raw strings.
    """
    check_results = [F.col("verdicts")[index] for index in range(len(checks))]
    failure_counts = [F.count_if(~is_valid) for is_valid in check_results]
    counts_df = (
        validate_columns(df, checks)
        .select(row_key, group_col, "verdicts")
        .distinct()
        .groupBy(group_col)
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(F.array_contains("verdicts", False)).alias("failed_rows"),
            reduce(add, map(F.count, check_results)).alias("evaluated_values"),
            reduce(add, failure_counts).alias("invalid_values"),
            F.array(*failure_counts).alias("failures"),
        )
    )
    column_names = F.lit([check.column for check in checks])
    worst_column = F.element_at(
        column_names, F.array_position("failures", F.array_max("failures")).cast("int")
    )
    scored_df = counts_df.withColumn(
        "score", percent_valid("invalid_values", "evaluated_values")
    )
    return scored_df.withColumn(
        "worst_column", F.when(F.col("invalid_values") > 0, worst_column)
    ).drop("failures")
