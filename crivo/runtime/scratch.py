"""Intermediate tables stored in the cluster's shared scratch folder, where they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crivo.errors import AuditInputError
from crivo.runtime.filesystem import UniqueFolder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_scoped_folders: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise AuditInputError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="crivo-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    folder = UniqueFolder(spark, get_scratch_root(spark), f"crivo-{label}")
    created_folders = _scoped_folders.get()
    if created_folders is not None:
        created_folders.append(folder)
    return folder.path


def materialize(
    rows: DataFrame, bulky: bool = False, **write_options: object
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage and giving Spark accurate size statistics.

    Set ``bulky`` to write large rows in small row groups, since a reader loads thousands of a group's rows at once.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(
        **(small_row_group_options(64) if bulky else {}) | write_options
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def small_row_group_options(rows_per_group: int) -> dict[str, object]:
    """Return Parquet write options that cap row group size, limiting reader and writer memory for large values."""
    return {"parquet.block.row.count.limit": rows_per_group}


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this scope. DataFrames backed by them become unreadable."""
    created_folders: list[UniqueFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


class IterationCheckpointer:
    """Manages checkpoints for an iterative job in which each step reads only the previous step's output.

    Scratch tables are retained for at most two steps, regardless of the number of iterations.
    """

    def __init__(self) -> None:
        self._handed_over: list[UniqueFolder] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Scope one iteration, deleting the previous step's scratch folders on success.

        The block must therefore materialize its results. Its own folders are retained until the next step succeeds
        or an enclosing ``scratch_scope`` exits.
        """
        created_folders: list[UniqueFolder] = []
        token = _scoped_folders.set(created_folders)
        try:
            yield
        finally:
            _scoped_folders.reset(token)
            if (outer_scope_folders := _scoped_folders.get()) is not None:
                outer_scope_folders.extend(created_folders)
        for folder in self._handed_over:
            folder.remove()
        self._handed_over = created_folders
