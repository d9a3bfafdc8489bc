"""Re-evaluate the design rules for each table as new data dictionary exports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.operators.catalog import TABLE_KEY
from crivo.operators.changes import cast_updates
from crivo.operators.issues import design_issues, rule_codes
from crivo.plans.catalog_refresh import StoredCatalog
from crivo.runtime.scratch import materialize
from crivo.settings import DEFAULT_SETTINGS, RuleSettings
from crivo.sinks.versioned import VersionedTable
from crivo.streaming.monitor import Monitor

# Schema of incremental exports: line number and export timestamp, followed by the dictionary columns as strings.
UPDATES_SCHEMA = (
    "line_no bigint, exported_at timestamp_ntz, owner string, table_name string, column_id string, "
    "column_name string, data_type string, data_length string, data_scale string, nullable string, "
    "default_on_null string, num_rows string, num_nulls string, num_distinct string, avg_col_len string, "
    "num_buckets string, density string, constraints string, col_comments string, tab_comments string"
)


class CatalogMonitor(Monitor):
    """Tracks each table's latest export and the issues found in it. An export may span multiple micro-batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: RuleSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.catalog = StoredCatalog(spark, f"{folder}/catalog")
        self._verdicts = VersionedTable(spark, f"{folder}/issues", TABLE_KEY)
        self._exports_seen = f"{folder}/exports_seen"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return cast_updates(stream)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch)
        lines.select(*TABLE_KEY, "exported_at").distinct().write.mode("append").parquet(
            self._exports_seen
        )
        current_rows = self.catalog.merge_lines(lines)
        # Add one row with a null rule per table, so that an export with no issues still replaces the previous issues.
        row_counts = current_rows.groupBy(*TABLE_KEY).agg(
            F.count("*").alias("catalog_rows")
        )
        self._verdicts.upsert(
            design_issues(current_rows, self.settings).unionByName(
                row_counts, allowMissingColumns=True
            )
        )

    def issues(self) -> DataFrame:
        """Return the issues found in each table's latest export."""
        return self._verdicts.read().filter(F.isnotnull("rule")).drop("catalog_rows")

    def result(self) -> DataFrame:
        """Return one row per table with its export count and a summary of the issues in its latest export."""
        exports = (
            self.spark.read.parquet(self._exports_seen)
            .groupBy(*TABLE_KEY)
            .agg(
                F.max("exported_at").alias("exported_at"),
                F.count_distinct("exported_at").alias("exports"),
            )
        )
        issue_summary = (
            self._verdicts.read()
            .groupBy(*TABLE_KEY)
            .agg(
                F.max("catalog_rows").alias("catalog_rows"),
                F.count("rule").alias("issues"),
                rule_codes().alias("rules"),
            )
        )
        return exports.join(issue_summary, list(TABLE_KEY))
