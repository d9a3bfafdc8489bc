"""Base class and helpers for monitors: checkpointed streaming queries that update stored tables per micro-batch."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crivo.runtime.scratch import new_scratch_path, scratch_scope
from crivo.runtime.tuning import session_settings
from crivo.sinks.versioned import VersionedTable

# Late rows are never dropped, so state grows without bound. RocksDB keeps it on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Monitor(ABC):
    """Base monitor that stores its checkpoint and tables in ``folder`` and resumes from them on restart.

    Spark replays the last micro-batch after a failure, so ``absorb`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each micro-batch contains the result rows that changed."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with a micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current results from the stored tables."""

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the streaming query, passing the ``trigger`` options to ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.absorb(batch, batch_id)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        # A streaming query copies the session configuration when it starts.
        with session_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self.start(stream, state_partitions, availableNow=True).awaitTermination()
        return self.result()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily duplicated row does
    not cause skew. ``current_timestamp`` is the batch timestamp, which Spark checkpoints and reuses on replay.
    """
    grouped = stream.withColumn("seen_at", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg(F.expr("min(seen_at) = max(seen_at) is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def add_to_totals(totals: VersionedTable, counts: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's counts to a small table of running totals, unless that batch was already applied."""
    count_columns = [name for name in counts.columns if name not in totals.key]
    all_counts = counts.withColumns(
        {"last_batch": F.lit(batch_id).cast("bigint"), "fresh": F.lit(True)}
    )
    if totals.exists():
        all_counts = all_counts.unionByName(
            totals.read().withColumn("fresh", F.lit(False))
        )
    is_replay = F.bool_or(~F.col("fresh") & (F.col("last_batch") >= batch_id))
    sums = [
        F.when(is_replay, F.sum(F.when(~F.col("fresh"), F.col(name)))).otherwise(
            F.sum(name)
        )
        for name in count_columns
    ]
    merged = all_counts.groupBy(*totals.key).agg(*sums, F.max("last_batch"))
    totals.replace(merged.toDF(*totals.key, *count_columns, "last_batch"))


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of roughly ``num_batches`` micro-batches, to backfill a monitor.

    The file source never splits a file across batches, so a table with too few files is first copied into smaller ones.
    """
    table = spark.read.schema(schema).parquet(path)
    if len(table.inputFiles()) < max(num_batches, 2):
        path = new_scratch_path(spark, "replay")
        num_files = num_batches * spark.sparkContext.defaultParallelism
        table.write.option(
            "maxRecordsPerFile", math.ceil(table.count() / num_files)
        ).parquet(path)
        table = spark.read.schema(schema).parquet(path)
    files_per_batch = math.ceil(len(table.inputFiles()) / num_batches)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
