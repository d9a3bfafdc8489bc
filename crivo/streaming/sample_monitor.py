"""Apply the data dictionary's format checks to a stream of rows fetched from multiple tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.functions.formats import STANDARD_FORMATS, ValueFormat
from crivo.operators.candidates import FORMAT_METRIC, annotate_catalog, rule_candidates
from crivo.operators.catalog import COLUMN_IDENTITY
from crivo.operators.conformity import validate_by_name, verdict_counts, with_score
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import lookup_join
from crivo.sinks.versioned import VersionedTable
from crivo.sources.samples import CELL_KEY, FetchedRows
from crivo.streaming.monitor import Monitor


class SampleMonitor(Monitor):
    """Tracks format conformity for a catalog's candidate columns over a stream with the ``FetchedRows`` schema.

    A column's format is inferred from its name alone, so cells can be validated and aggregated before any join. Only
    the counts of columns updated by a micro-batch are joined to the candidates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        formats: Sequence[ValueFormat] = STANDARD_FORMATS,
    ):
        super().__init__(spark, folder)
        self.formats = formats
        self.metrics = VersionedTable(spark, f"{folder}/metrics", key=COLUMN_IDENTITY)
        self._candidates = materialize(
            rule_candidates(
                annotate_catalog(catalog, formats), [FORMAT_METRIC]
            ).selectExpr(
                *COLUMN_IDENTITY,
                "owner scope",
                "upper(table_name) table_key",
                "upper(column_name) column_key",
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        last_invalid_at = F.max(F.when(~F.col("valid"), F.col("fetched_at"))).alias(
            "last_invalid_at"
        )
        grouped = validate_by_name(FetchedRows(stream).cells(), self.formats).groupBy(
            *CELL_KEY, "semantic_tag"
        )
        return grouped.agg(*verdict_counts(F.col("valid")), last_invalid_at)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        updated_counts = lookup_join(
            self._candidates, batch.filter("evaluated_rows > 0"), CELL_KEY, "inner"
        )
        self.metrics.upsert(with_score(updated_counts.drop(*CELL_KEY)))

    def result(self) -> DataFrame:
        return self.metrics.read()
