"""A persisted catalog, updated incrementally from per-table exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.operators.catalog import TABLE_KEY
from crivo.operators.changes import get_latest_exports, cast_updates
from crivo.runtime.scratch import materialize, scratch_scope
from crivo.runtime.skew import lookup_join
from crivo.sinks.versioned import VersionedTable


class StoredCatalog:
    """Persisted catalog rows with an ``exported_at`` timestamp, which is null for rows from the full export."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, TABLE_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def reset(self, catalog: DataFrame) -> None:
        """Overwrite the stored catalog with a full export."""
        self._table.replace(
            catalog.withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Replace each table's rows with its latest export. ``updates_df`` holds raw rows with an ``exported_at``.

        The merge is idempotent: batching, ordering and duplicates do not affect the result, so an interrupted merge
        is safe to retry.
        """
        with scratch_scope():
            self.merge_lines(cast_updates(updates_df))

    def merge_lines(self, rows_df: DataFrame) -> DataFrame:
        """Upsert already typed rows as in ``merge`` and return the current rows of the affected tables."""
        rows_df = rows_df.withColumn(
            "exported_at", F.col("exported_at").cast("timestamp_ntz")
        )
        if self._table.exists():
            stored_df = self.read()
            prior_updates_df = stored_df.filter(F.isnotnull("exported_at"))
            matched_df = lookup_join(
                prior_updates_df,
                rows_df.select(*TABLE_KEY).distinct(),
                TABLE_KEY,
                "left_semi",
            )
            rows_df = matched_df.unionByName(rows_df, allowMissingColumns=True).select(
                *stored_df.columns
            )
        latest_df = materialize(get_latest_exports(rows_df))
        self._table.upsert(latest_df)
        return latest_df
