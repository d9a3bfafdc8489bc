"""Helpers for building DataFrames and running Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from itertools import chain, islice
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crivo.runtime.scratch import new_scratch_path

Item = TypeVar("Item")

MAX_CONCURRENT_ACTIONS = 8


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without reading any data. For a plain scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), frames)


def union_in_batches(frames: Iterable[DataFrame], **write_options: object) -> DataFrame:
    """Union one or more DataFrames. Multiple inputs are materialized one at a time to keep each query plan small."""
    iterator = iter(frames)
    first_df = next(iterator)
    second_df = next(iterator, None)
    if second_df is None:
        return first_df
    path = new_scratch_path(first_df.sparkSession, "batches")
    for batch_df in chain((first_df, second_df), iterator):
        batch_df.write.options(**write_options).mode("append").parquet(path)
    return first_df.sparkSession.read.schema(first_df.schema).parquet(path)


def with_projection_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Add an optimizer barrier so that expensive ``columns`` are evaluated only once per row.

    Without it, Spark inlines their expressions at every reference in downstream filters and re-evaluates them for
    each row of a downstream ``explode``. Neither happens to generator output.
    """
    return rows.select(rows.drop(*columns)["*"], F.inline(F.array(F.struct(*columns))))


def isolate_codegen(column: Column) -> Column:
    """Return an equivalent expression that repeats ``column``, so Spark compiles it into a separate Java method.

    Whole-stage codegen otherwise fuses a stage into one method, and the JVM does not JIT-compile methods larger than
    8,000 bytes.
    """
    return F.greatest(column, column)


def iter_batches(items: Iterable[Item], batch_size: int) -> Iterator[list[Item]]:
    """Yield lists of at most ``batch_size`` items. Empty input yields one empty list."""
    iterator = iter(items)
    yield list(islice(iterator, batch_size))
    while batch := list(islice(iterator, batch_size)):
        yield batch


def local_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as column metadata, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Item]]
) -> list[Item]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
