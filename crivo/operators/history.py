"""Change history: indicator trends across reports, and column definitions across exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crivo.functions.text import is_full_match, strip
from crivo.operators.catalog import KEY_FLAGS, TABLE_KEY
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import lookup_join

# Attributes that make up a column definition. Statistics and comments are excluded.
DEFINITION = ("data_type", "data_length", "data_scale", "nullable", *KEY_FLAGS)

_RUN_STAMP = r"(?!0000)\d{8}_(?:[01]\d|2[0-3])[0-5]\d"
_SCORE = r"-?\d+(?:\.\d+)?"


def indicator_trend(indicators: DataFrame) -> DataFrame:
    """Build a time series per schema and indicator, with the change since the previous run and since the first.

    ``indicators`` has ``schema_name``, ``indicator``, ``run_stamp`` and a string ``value``. Rows with an invalid
    timestamp or a value that is not a plain decimal are dropped. Duplicates within a run are resolved by keeping the
    highest ``report_line``. Indicators missing from a run are not filled in.
    """
    run_stamp = F.col("run_stamp")
    value = F.col("value")
    write_order = (
        F.col("report_line") if "report_line" in indicators.columns else F.lit(0)
    )
    is_valid_date = F.try_to_date(
        F.regexp_replace(run_stamp, r"\A(\d{4})(\d\d)(\d\d)_.*", "$1-$2-$3")
    ).isNotNull()
    scores = (
        indicators.withColumns({"run_stamp": strip(run_stamp), "value": strip(value)})
        .filter(
            is_full_match(run_stamp, _RUN_STAMP)
            & is_valid_date
            & is_full_match(value, _SCORE)
        )
        .groupBy("schema_name", "indicator", "run_stamp")
        .agg(F.max_by(value.cast("double"), write_order).alias("score"))
    )
    run_window = Window.partitionBy("schema_name", "indicator").orderBy(run_stamp)
    score = F.col("score")
    change = F.col("score_change")
    direction = (
        F.when(change.isNull(), "FIRST")
        .when(change > 0, "UP")
        .when(change < 0, "DOWN")
        .otherwise("SAME")
    )
    return scores.select(
        "schema_name",
        "indicator",
        "run_stamp",
        F.row_number().over(run_window).cast("bigint").alias("run_no"),
        "score",
        F.lag(run_stamp).over(run_window).alias("previous_stamp"),
        (score - F.lag(score).over(run_window)).alias("score_change"),
        (score - F.first(score).over(run_window)).alias("total_change"),
    ).withColumn("direction", direction)


def column_history(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of column definitions, each valid over consecutive exports of its table.

    ``catalog`` is the initial export, which has no timestamp, and ``updates`` holds the typed rows of later exports.
    ``ended_by`` is whether the export at ``valid_to`` CHANGED or DROPPED the column, and is empty for current versions.
    """
    column_keys = (*TABLE_KEY, "column_name")
    export_rows = catalog.select(*column_keys, "line_no", *DEFINITION).unionByName(
        updates.select(*column_keys, "line_no", *DEFINITION, "exported_at"),
        allowMissingColumns=True,
    )
    definition = F.min_by(F.struct(*DEFINITION), "line_no").alias("definition")
    snapshots = materialize(
        export_rows.groupBy(*column_keys, F.struct("exported_at").alias("export")).agg(
            definition
        )
    )

    table_window = Window.partitionBy(*TABLE_KEY).orderBy("export")
    exports = (
        snapshots.select(*TABLE_KEY, "export")
        .distinct()
        .withColumns(
            {
                "export_no": F.row_number().over(table_window),
                "next_time": F.lead("export.exported_at").over(table_window),
            }
        )
    )
    column_window = Window.partitionBy(*column_keys).orderBy("export_no")
    is_unchanged = (
        F.lag("export_no").over(column_window) == F.col("export_no") - 1
    ) & (F.lag("definition").over(column_window) == F.col("definition"))
    ended_by = (
        F.when(F.isnull("next_time"), "")
        .when(
            F.lead("export_no").over(column_window) == F.col("export_no") + 1, "CHANGED"
        )
        .otherwise("DROPPED")
    )
    return (
        lookup_join(snapshots, exports, [*TABLE_KEY, "export"], "inner")
        .withColumns(
            {"starts": ~F.coalesce(is_unchanged, F.lit(False)), "ended_by": ended_by}
        )
        .withColumn("version_no", F.count_if("starts").over(column_window).cast("int"))
        .groupBy(*column_keys, "version_no", "definition")
        .agg(
            F.min_by("export.exported_at", "export_no").alias("valid_from"),
            F.max_by("next_time", "export_no").alias("valid_to"),
            F.max_by("ended_by", "export_no").alias("ended_by"),
        )
        .select(
            *column_keys,
            "version_no",
            "valid_from",
            "valid_to",
            "ended_by",
            "definition.*"
        )
    )
