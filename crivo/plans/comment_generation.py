"""Generate table and column comments in bulk, caching replies to avoid duplicate requests."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.operators.comments import (
    undocumented_columns,
    undocumented_tables,
    with_prompts,
)
from crivo.operators.references import with_references
from crivo.runtime import filesystem
from crivo.runtime.frames import local_frame
from crivo.runtime.scratch import materialize

# Takes a request mapping with ``kind`` (table or column), ``prompt`` and ``context``, and returns the reply.
# It runs on the executors, so it must be picklable. Exceptions are caught and recorded per request.
Generator = Callable[[Mapping[str, Any]], str | None]

_OUTCOME = "request_key string, reply_text string, error_text string"
_CACHE_SCHEMA = f"{_OUTCOME}, reply_id bigint, replied_at timestamp"


@dataclass(frozen=True)
class CommentGeneration:
    """A comment generator backed by a cache. Without a generator, only cached results are returned.

    ``parallelism`` caps concurrent requests and defaults to one per core; set it to the model service's limit.
    Failures are cached too, and retried only if ``retry_failures`` is set. Results are cached in ``instalments``
    batches: a crash loses at most one batch, and an executor failure loses only the requests of its running tasks.
    """

    cache_folder: str
    generator: Generator | None = None
    parallelism: int | None = None
    retry_failures: bool = False
    instalments: int = 1

    def __call__(self, catalog: DataFrame) -> DataFrame:
        """Return replies for all undocumented tables and columns, in the format ``suggest_comments`` expects."""
        enriched_df = with_references(catalog)
        undocumented_dfs = (
            undocumented_columns(enriched_df),
            undocumented_tables(enriched_df),
        )
        column_requests_df, table_requests_df = (
            with_prompts(df).drop("context") for df in undocumented_dfs
        )
        return self.answer(
            materialize(column_requests_df.unionByName(table_requests_df))
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Add ``reply_text``, ``error_text`` and ``from_cache`` to the output of ``with_prompts``."""
        spark = requests_df.sparkSession
        run_id = time.time_ns()
        if self.generator is not None:
            for batch_index in range(self.instalments):
                self._generate(
                    requests_df.where(
                        F.crc32("request_key") % self.instalments == batch_index
                    ),
                    run_id,
                )

        latest_result = F.max_by(
            F.struct("reply_text", "error_text", "reply_id", "replied_at"), "reply_id"
        )
        latest_df = (
            self._cache(spark)
            .groupBy("request_key")
            .agg(latest_result.alias("outcome"))
        )
        replies_df = requests_df.join(
            latest_df.select("request_key", "outcome.*"), "request_key", "left"
        )
        return replies_df.withColumn(
            "from_cache", F.coalesce(F.col("reply_id") != run_id, F.lit(False))
        )

    def _generate(self, requests_df: DataFrame, run_id: int) -> None:
        spark = requests_df.sparkSession
        completed_df = self._cache(spark).where(
            F.isnull("error_text") | F.lit(not self.retry_failures)
        )
        pending_df = (
            requests_df.select("request_key", "kind", "prompt", "context_json")
            .dropDuplicates(["request_key"])
            .join(completed_df, "request_key", "left_anti")
            .repartition(
                self.parallelism or spark.sparkContext.defaultParallelism,
                F.xxhash64("request_key"),
            )
        )
        results_df = pending_df.mapInPandas(
            _make_generation_task(self.generator), _OUTCOME
        )
        cache_entries_df = results_df.withColumns(
            {"reply_id": F.lit(run_id), "replied_at": F.current_timestamp()}
        )
        cache_entries_df.write.mode("append").parquet(self.cache_folder)

    def _cache(self, spark: SparkSession) -> DataFrame:
        if filesystem.exists(spark, self.cache_folder):
            return spark.read.schema(_CACHE_SCHEMA).parquet(self.cache_folder)
        return local_frame(spark, [], _CACHE_SCHEMA)


def _make_generation_task(
    generator: Generator,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function as a closure, so executors can run it without this package installed."""

    def process_request(request) -> tuple[str, str | None, str | None]:
        try:
            context = json.loads(request.context_json)
            reply = generator(
                {"kind": request.kind, "prompt": request.prompt, "context": context}
            )
        except Exception as error:
            return request.request_key, None, str(error) or type(error).__name__
        return request.request_key, None if reply is None else str(reply), None

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                map(process_request, batch.itertuples()),
                columns=["request_key", "reply_text", "error_text"],
            )

    return process_batches
