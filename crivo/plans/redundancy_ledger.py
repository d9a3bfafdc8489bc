"""Maintain exact duplicate metrics incrementally across inserts and deletes, shuffling only the changed rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crivo.functions.numbers import percent_valid
from crivo.operators.redundancy import fingerprint_counts
from crivo.sinks.bucketed import BucketedSegments, segments_to_merge
from crivo.sinks.versioned import VersionedTable

_COLUMN_KEY = ["table_name", "column_name"]
_VALUE_KEY = [*_COLUMN_KEY, "digest"]
_COUNTS_SCHEMA = (
    "table_name string, column_name string, digest binary, occurrences bigint"
)

# DataFrames keyed by table name, as expected by ``duplicate_counts``.
Tables = Mapping[str, DataFrame]


class RedundancyLedger:
    """Per-column value counts stored under ``path``. Concurrent writers are not supported.

    Each batch appends a segment of fingerprint counts, which are negative for deleted rows. All segments share the
    same bucketing, so a batch joins to the previous counts without a shuffle. When there are more than
    ``max_segments`` segments, the small ones are compacted bucket by bucket. A batch is committed only once it is
    recorded in the journal, so an interrupted batch can be retried.

    The number of ``buckets`` is fixed by the first batch. Allow one bucket per ten million expected distinct values.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = 200, max_segments: int = 8
    ):
        self._spark = spark
        self._path = path
        self._buckets = buckets
        self._max_segments = max_segments
        self._journal = VersionedTable(spark, f"{path}/journal")

    def add(
        self, batch_id: str, inserts: Tables, deletes: Tables | None = None
    ) -> bool:
        """Apply a batch of ``inserts`` and ``deletes`` to the counts. Either may be empty, but not both.

        Pass an update as a delete of the old row and an insert of the new one. Deleting a value more times than it was
        inserted raises an error and leaves the metrics unchanged. Returns whether ``batch_id`` was new; replaying a
        committed batch is a no-op.
        """
        if not inserts and not deletes:
            raise ValueError("A batch needs a table to add or to withdraw")
        committed_batches, segments, store = self._state()
        if batch_id in committed_batches:
            return False
        columns, counts = _signed_counts(inserts, deletes)
        new_segment = store.write(
            _sum_occurrences(counts.repartition(store.buckets, *_VALUE_KEY))
        )

        batch_counts = store.read([new_segment])
        entries = (
            columns.join(
                _compute_column_deltas(
                    batch_counts,
                    store.read(segments) if segments else batch_counts.limit(0),
                ),
                _COLUMN_KEY,
                "left",
            )
            .fillna(0)
            .withColumns(
                {
                    "batch": F.lit(batch_id),
                    "batch_no": F.lit(len(committed_batches) + 1),
                }
            )
            .withColumns(
                {"segment": F.lit(new_segment), "buckets": F.lit(store.buckets)}
            )
        )
        journal = (
            self._journal.read().unionByName(entries) if committed_batches else entries
        )
        if len(segments) >= self._max_segments:
            small_segments = segments_to_merge(
                {name: store.size(name) for name in [*segments, new_segment]}
            )
            journal = journal.replace(
                small_segments,
                store.write(_sum_occurrences(store.read(small_segments))),
                "segment",
            )
        self._journal.replace(journal)
        return True

    def history(self) -> DataFrame:
        """Return ``added_rows`` (net of deletes) and cumulative duplicate metrics per column and ``batch``."""
        window = Window.partitionBy(*_COLUMN_KEY).orderBy("batch_no")
        totals = {
            "evaluated_rows": F.sum("added_rows").over(window),
            "valid_rows": F.sum("added_values").over(window),
        }
        entries = (
            self._journal.read()
            .withColumns(totals)
            .select(*_COLUMN_KEY, "batch_no", "batch", "added_rows", *totals)
        )
        return _with_score(entries)

    def current(self) -> DataFrame:
        """Return per-column duplicate metrics across all batches, reading only the journal."""
        totals = F.sum("added_rows").alias("evaluated_rows"), F.sum(
            "added_values"
        ).alias("valid_rows")
        return _with_score(self._journal.read().groupBy(*_COLUMN_KEY).agg(*totals))

    def counts(self) -> DataFrame:
        """Return the current ``occurrences`` per column and ``digest``. Requires at least one committed batch."""
        _, segments, store = self._state()
        return _sum_occurrences(store.read(segments))

    def obsolete_folders(self) -> list[str]:
        """List old journal versions and compacted or uncommitted segments. Do not call while a batch is being added.

        Deleting them is left to the site's retention policy.
        """
        _, segments, store = self._state()
        return [*self._journal.obsolete_folders(), *store.folders_except(segments)]

    def _state(self) -> tuple[set[str], list[str], BucketedSegments]:
        """Return the committed batch IDs, the active segment names and the segment store."""
        journal_rows = []
        if self._journal.exists():
            journal_rows = (
                self._journal.read()
                .select("batch", "segment", "buckets")
                .distinct()
                .collect()
            )
        buckets = journal_rows[0].buckets if journal_rows else self._buckets
        store = BucketedSegments(
            self._spark, f"{self._path}/counts", _COUNTS_SCHEMA, _VALUE_KEY, buckets
        )
        return (
            {row.batch for row in journal_rows},
            sorted({row.segment for row in journal_rows}),
            store,
        )


def _signed_counts(
    inserts: Tables, deletes: Tables | None
) -> tuple[DataFrame, DataFrame]:
    """Return the combined ``fingerprint_counts`` of ``inserts`` and ``deletes``, with delete counts negated."""
    if not deletes:
        return fingerprint_counts(inserts)
    columns, counts = fingerprint_counts(deletes)
    counts = counts.withColumn("occurrences", -F.col("occurrences"))
    if not inserts:
        return columns, counts
    insert_columns, insert_counts = fingerprint_counts(inserts)
    return columns.unionByName(insert_columns).distinct(), counts.unionByName(
        insert_counts
    )


def _compute_column_deltas(
    batch_counts: DataFrame, stored_counts: DataFrame
) -> DataFrame:
    """Return the net change in each column's row count and distinct count from applying ``batch_counts``."""
    value_counts = (
        batch_counts.withColumnRenamed("occurrences", "change")
        .join(stored_counts, _VALUE_KEY, "left")
        .groupBy(*_VALUE_KEY, "change")
        .agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("before"))
    )
    before = F.col("before")
    after = F.col("before") + F.col("change")
    negative_count_error = F.raise_error(
        F.format_string(
            "A value of %s.%s is withdrawn more often than it was added", *_COLUMN_KEY
        )
    )
    distinct_delta = F.when(after < 0, negative_count_error).otherwise(
        (after > 0).cast("int") - (before > 0).cast("int")
    )
    return value_counts.groupBy(*_COLUMN_KEY).agg(
        F.sum("change").alias("added_rows"), F.sum(distinct_delta).alias("added_values")
    )


def _sum_occurrences(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy(*_VALUE_KEY)
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter("occurrences != 0")
    )


def _with_score(totals: DataFrame) -> DataFrame:
    metrics = totals.withColumn(
        "invalid_rows", F.col("evaluated_rows") - F.col("valid_rows")
    )
    return metrics.withColumn(
        "score",
        F.when(
            F.col("evaluated_rows") > 0, percent_valid("invalid_rows", "evaluated_rows")
        ),
    )
