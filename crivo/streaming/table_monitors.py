"""Single-table monitors that handle late and duplicate rows. Rows with the same key are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.functions.data_types import as_text
from crivo.functions.numbers import percent, percent_valid
from crivo.functions.text import fingerprint, nullify_placeholders
from crivo.operators.conformity import ColumnCheck, validate_columns
from crivo.sinks.versioned import VersionedTable
from crivo.streaming.monitor import Monitor, add_to_totals, deduplicate_stream


class ConformityMonitor(Monitor):
    """Tracks format conformity per ``period`` (such as the issue date) and checked column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        row_key: str,
        period: Column,
        checks: Sequence[ColumnCheck],
    ):
        super().__init__(spark, folder)
        self.row_key = row_key
        self.period = period
        self.checks = checks
        self.totals = VersionedTable(
            spark, f"{folder}/totals", key=["period", "column_name"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            validate_columns(stream, self.checks).select(
                self.row_key, self.period.alias("period"), "verdicts"
            )
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        column_name = F.lit([check.column for check in self.checks])[
            F.col("index")
        ].alias("column_name")
        check_results = batch.select(
            "period", F.posexplode("verdicts").alias("index", "valid")
        )
        counts = check_results.groupBy("period", column_name).agg(
            F.count("*").alias("received_rows"),
            F.count("valid").alias("evaluated_rows"),
            F.count_if(~F.col("valid")).alias("invalid_rows"),
        )
        add_to_totals(self.totals, counts, batch_id)

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .drop("last_batch")
            .withColumn("score", percent_valid("invalid_rows", "evaluated_rows"))
        )


class RedundancyMonitor(Monitor):
    """Tracks exact duplicate counts per ``period`` and column. The state store holds at most 32 bytes per value."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        row_key: str,
        period: Column,
        columns: Sequence[str],
    ):
        super().__init__(spark, folder)
        self.row_key = row_key
        self.period = period
        self.columns = columns
        self.totals = VersionedTable(
            spark, f"{folder}/totals", key=["period", "column_name"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate rows and values in a single state store. A new row increments the row count of its non-null
        columns, and a new value increments its column's distinct count. A redelivered row changes neither.
        """

        def build_event(
            kind: str, key: Column, column_mask: Sequence[Column | bool]
        ) -> Column:
            flags = F.array(*map(F.lit, column_mask)).alias("counts_for")
            return F.struct(
                F.lit(kind).alias("kind"), fingerprint(key).alias("identity"), flags
            )

        values = stream.select(
            self.period.alias("period"),
            F.col(self.row_key).cast("string").alias("row_key"),
            *[
                nullify_placeholders(as_text(stream.schema[name])).alias(f"value_{i}")
                for i, name in enumerate(self.columns)
            ],
        )
        value_columns = values.columns[2:]
        events = F.array(
            build_event(
                "row", F.col("row_key"), [F.isnotnull(name) for name in value_columns]
            ),
            *[
                build_event(
                    "value",
                    F.col(name),
                    [
                        F.isnotnull(name) if other == name else False
                        for other in value_columns
                    ],
                )
                for name in value_columns
            ],
        )
        return deduplicate_stream(values.select("period", F.inline(events)))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        column_name = F.lit(list(self.columns))[F.col("index")].alias("column_name")
        events = batch.select(
            "period", "kind", F.posexplode("counts_for").alias("index", "counts")
        ).filter("counts")
        counts = events.groupBy("period", column_name).agg(
            F.expr("count_if(kind = 'row') evaluated_rows"),
            F.expr("count_if(kind = 'value') distinct_values"),
        )
        add_to_totals(self.totals, counts, batch_id)

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .drop("last_batch")
            .withColumns(
                {
                    "surplus_rows": F.col("evaluated_rows") - F.col("distinct_values"),
                    "score": percent("distinct_values", "evaluated_rows"),
                }
            )
        )
