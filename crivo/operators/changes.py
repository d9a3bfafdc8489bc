"""Incremental per-table exports and the resulting changes in design issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.operators.catalog import (
    TABLE_KEY,
    require_columns,
    split_by_owner,
    cast_lines,
)
from crivo.operators.issues import design_issues
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import lookup_join
from crivo.settings import DEFAULT_SETTINGS, RuleSettings


def cast_updates(updates: DataFrame) -> DataFrame:
    """Cast update lines to catalog rows, preserving ``exported_at``. Supports streaming."""
    lines = split_by_owner(updates)
    require_columns(lines, ("line_no", "exported_at"))
    return cast_lines(lines)


def latest_export_times(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*TABLE_KEY).agg(F.max("exported_at").alias("exported_at"))


def get_latest_exports(lines: DataFrame) -> DataFrame:
    """Return the typed update lines from each table's latest export, deduplicating redelivered lines."""
    latest_lines = lookup_join(
        lines, latest_export_times(lines), [*TABLE_KEY, "exported_at"], "left_semi"
    )
    return latest_lines.select(*lines.columns).distinct()


def issue_changes(
    catalog: DataFrame, updates: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the design issues that are FIXED or NEW after the typed ``updates``. Only updated tables are audited."""
    after = materialize(get_latest_exports(updates))
    before = lookup_join(catalog, latest_export_times(after), TABLE_KEY, "inner")
    versions = before.withColumn("updated", F.lit(False)).unionByName(
        after.withColumn("updated", F.lit(True)), allowMissingColumns=True
    )
    issues = design_issues(
        versions, settings, table_key=(*TABLE_KEY, "exported_at", "updated")
    )
    issue_key = (*TABLE_KEY, "column_name", "rule", "expected")
    issue_presence = issues.groupBy(*issue_key, "exported_at").agg(
        F.bool_or(~F.col("updated")).alias("earlier"),
        F.bool_or("updated").alias("later"),
    )
    change_type = (
        F.when(F.col("earlier"), "FIXED").otherwise("NEW").alias("change_type")
    )
    return issue_presence.filter("earlier != later").select(
        *issue_key, change_type, "exported_at"
    )
