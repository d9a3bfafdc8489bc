"""Helpers for running NumPy and Arrow kernels on size-bounded blocks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crivo.llm.arrays import find_run_offsets, split_balanced_ranges
from crivo.runtime.frames import estimate_size_bytes
from crivo.runtime.session import ARROW_BATCH_BYTES, RECOMMENDED_SETTINGS

# Small enough for a kernel's working arrays to fit in the CPU cache.
BLOCK_BYTES = 512 * 1024

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

_STORED_BYTES_PER_TASK = 32 * 1024 * 1024
_TEXT_BYTES_PER_TASK = 64 * 1024 * 1024

# Spark's maximum number of shuffle partitions.
MAX_TASKS = 1 << 24

# Kernel output: one NumPy array, Arrow array or list per schema field.
Columns = Sequence[object]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into blocks of up to roughly ``block_bytes`` of string or binary data."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, stop in split_balanced_ranges(row_sizes, block_bytes):
            yield batch.slice(start, stop - start)
        # Arrow's memory pool retains freed memory, and Python workers are reused across tasks.
        pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    schema: str,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``kernel`` to the Arrow record batches of each partition."""
    _limit_arrow_batch_size(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in kernel(batches)
        ),
        fields,
    )


def map_groups(
    df: DataFrame,
    sort_cols: Sequence[str],
    schema: str,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to sorted batches of complete groups, keyed by the first column in ``sort_cols``.

    Unlike ``applyInArrow``, each call processes many small groups. The caller must ensure that group sizes are
    bounded, and can set ``num_partitions`` to control parallelism.
    """
    key = sort_cols[0]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, key):
            yield from kernel(batch)

    partitioned_df = (
        df.repartition(key)
        if num_partitions is None
        else df.repartition(num_partitions, key)
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(*sort_cols), schema, process_partition
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer column ``key`` so that no group spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    schema: str,
    kernel_factory: Callable[[], Callable[..., Columns]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` using an Arrow UDF, replacing any with the same name.

    ``kernel_factory`` is called once per task. The kernel takes one Arrow array per input column and must return the
    same number of rows. Only ``input_cols`` are serialized to the Python worker.
    """
    _limit_arrow_batch_size(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def compute(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for block in iter_blocks(
            map(pa.RecordBatch.from_struct_array, structs), block_bytes
        ):
            yield _to_record_batch(
                kernel(*block.columns), arrow_schema
            ).to_struct_array()

    columns = [
        F.col(column) if isinstance(column, str) else column for column in input_cols
    ]
    computed = F.arrow_udf(compute, fields)(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )
    # Wrap the UDF in a generator to stop Spark from duplicating the call in every downstream filter.
    return df.select(df.drop(*fields.names)["*"], F.inline(F.array(computed)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for Spark to split across all cores. Larger tables are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    if not 2 * BLOCK_BYTES <= size < num_cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(min(num_cores, size // BLOCK_BYTES))


def estimate_tasks_by_storage(
    df: DataFrame, bytes_per_task: int = _STORED_BYTES_PER_TASK
) -> int:
    """Estimate a task count for a stored table that bounds bytes per task and keeps the cores busy on small inputs."""
    size = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(size // bytes_per_task + 1, min(size // BLOCK_BYTES + 1, num_cores)),
        MAX_TASKS,
    )


def estimate_tasks_by_volume(df: DataFrame, payload_col: str) -> int:
    """Estimate a task count from the total bytes in ``payload_col``, with the shuffle partition count as a minimum."""
    total_bytes = df.agg(F.sum(F.octet_length(payload_col))).first()[0] or 0
    return min(
        max(
            total_bytes // _TEXT_BYTES_PER_TASK + 1,
            get_shuffle_partitions(df.sparkSession),
        ),
        MAX_TASKS,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless it is already configured, as it is in sessions from ``build_session``.

    Executors hold several off-heap copies of each batch, which at Spark's default size adds up to hundreds of
    megabytes for long texts. Evaluation is lazy, so the setting must remain in effect after the operator returns.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, RECOMMENDED_SETTINGS[ARROW_BATCH_BYTES])


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
