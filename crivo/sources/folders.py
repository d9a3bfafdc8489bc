"""List and read directory trees of any size, including hidden files (names starting with a dot or an underscore).

Spark's readers skip hidden files and keep their file index on the driver. Here the listing is a table built
breadth-first. When Arrow can access the file system, executors list the folders and read the files, so no file names
are collected to the driver.

Python tasks cannot access a file system that only Hadoop supports. In that case the driver lists it and passes the
paths to Spark's readers in bounded batches; executors still read the contents directly. Hidden files are exposed to
those readers under an alias, using a Hadoop ViewFs mount table.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crivo.runtime import filesystem
from crivo.runtime.frames import iter_batches, local_frame, union_in_batches
from crivo.runtime.scratch import materialize, new_scratch_path, small_row_group_options
from crivo.runtime.skew import lookup_join, collect_sorted
from crivo.runtime.tuning import (
    FILES_PER_PLAN,
    LINES_PER_BLOCK,
    LISTING_TASKS,
    session_settings,
)
from crivo.sources.csv_syntax import BYTE_ORDER_MARK

# Config key listing the URI schemes to try with Arrow. Add an object store only if Arrow and Hadoop use the same
# endpoint and credentials for it.
ARROW_SCHEMES = "spark.crivo.arrowSchemes"
_DEFAULT_ARROW_SCHEMES = "file,hdfs"

_LISTING_SCHEMA = (
    "file_path string, is_folder boolean, file_size bigint, modified_ms bigint"
)
_HIDDEN_FILE_PATTERN = re.compile(r"(\A|/)[._][^/]*\Z")
# Hadoop writes checksum files next to local files and omits them from its listings.
_CHECKSUM_FILE_PATTERN = re.compile(r"\..*\.crc\Z")
_FOLDERS_PER_TASK = 64
_BYTES_PER_TASK = 64 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 128 * 1024
_BYTES_PER_ARROW_BATCH = 4 * 1024 * 1024


class Folder:
    """A folder on any file system that Spark can access. Raises an error if ``path`` is not an existing folder."""

    def __init__(self, spark: SparkSession, path: str):
        filesystem.require_folder(spark, path)
        self.spark = spark
        self._scheme, authority, root = filesystem.split_qualified_path(spark, path)
        self._system = f"{self._scheme}://{authority}"
        self._root = root.rstrip("/")

    def listing(self) -> DataFrame:
        """Return a materialized recursive file listing: relative ``file_path``, ``file_size`` and ``modified_ms``."""
        scratch_path = new_scratch_path(self.spark, "listing")
        reader = self.spark.read.schema(_LISTING_SCHEMA)
        folders = local_frame(self.spark, [("",)], "folder string")
        count = 1
        level_paths = []
        while count:
            level_paths.append(f"{scratch_path}/{len(level_paths)}")
            entries = (
                self._list_by_arrow(folders, count)
                if self._arrow_reaches_it
                else self._list_by_hadoop(folders)
            )
            entries.write.parquet(level_paths[-1])
            folders = (
                reader.parquet(level_paths[-1])
                .where("is_folder")
                .selectExpr("file_path || '/' AS folder")
            )
            count = folders.count()
        return reader.parquet(*level_paths).where("NOT is_folder").drop("is_folder")

    def listing_of(self, name: str) -> DataFrame:
        """Return the listing row for a single file directly inside the folder."""
        entries = filesystem.entries(self.spark, f"{self._system}{self._root}/{name}")
        return local_frame(self.spark, [next(entries)], _LISTING_SCHEMA).drop(
            "is_folder"
        )

    def read_whole(self, files: DataFrame) -> DataFrame:
        """Return ``file_path`` and ``file_bytes`` for the given non-empty files, reading each file once."""
        if not self._arrow_reaches_it:
            contents = self._read_by_hadoop(
                files, "binaryFile", lambda df: df.select("file_path", "content")
            )
        else:
            contents = self._read_by_arrow(
                files.selectExpr("file_path", "0L AS block", "file_size AS size")
            )
        return materialize(
            contents.selectExpr("file_path", "content AS file_bytes"), bulky=True
        )

    def read_ranges(self, files: DataFrame, range_bytes: int) -> DataFrame:
        """Read files as byte ranges. Concatenating ``content`` in ``block`` order reproduces each file exactly."""
        if not self._arrow_reaches_it:
            return self._read_by_hadoop(files, "text", _lines_to_ranges)
        offsets = files.withColumn(
            "block", F.expr(f"explode(sequence(0L, file_size - 1, {range_bytes}L))")
        )
        return self._read_by_arrow(
            offsets.withColumn(
                "size", F.expr(f"least({range_bytes}, file_size - block)")
            )
        )

    @cached_property
    def _arrow_reaches_it(self) -> bool:
        if self._scheme not in self.spark.conf.get(
            ARROW_SCHEMES, _DEFAULT_ARROW_SCHEMES
        ).split(","):
            return False
        if self._scheme == "file":
            return True
        uri = self._arrow_uri()

        def check_access(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            try:
                fs, root = FileSystem.from_uri(uri)
                is_accessible = fs.get_file_info(root).type == FileType.Directory
            except (OSError, pa.ArrowException):
                is_accessible = False
            yield pa.record_batch({"reached": [is_accessible]})

        return (
            self.spark.range(1, numPartitions=1)
            .mapInArrow(check_access, "reached boolean")
            .first()
            .reached
        )

    def _arrow_uri(self) -> str:
        return re.sub(r"\As3a:", "s3:", self._system) + quote(self._root or "/")

    def _list_by_arrow(self, folders: DataFrame, count: int) -> DataFrame:
        uri = self._arrow_uri()
        schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for folder in (
                folder for batch in batches for folder in batch["folder"].to_pylist()
            ):
                entries = [
                    (
                        folder + entry.base_name,
                        not entry.is_file,
                        entry.size,
                        (entry.mtime_ns or 0) // 1_000_000,
                    )
                    for entry in fs.get_file_info(FileSelector(f"{root}/{folder}"))
                    if entry.type in (FileType.File, FileType.Directory)
                    and not _CHECKSUM_FILE_PATTERN.match(entry.base_name)
                ]
                if entries:
                    yield pa.record_batch(list(zip(*entries)), schema=schema)

        return folders.repartition(-(-count // _FOLDERS_PER_TASK), "folder").mapInArrow(
            list_folders, _LISTING_SCHEMA
        )

    def _list_by_hadoop(self, folders: DataFrame) -> DataFrame:
        entries = (
            (folder + name, *metadata)
            for (folder,) in folders.toLocalIterator()
            for name, *metadata in filesystem.entries(
                self.spark, f"{self._system}{self._root}/{folder}"
            )
        )
        batches = iter_batches(entries, FILES_PER_PLAN.of(self.spark))
        return union_in_batches(
            local_frame(self.spark, batch, _LISTING_SCHEMA) for batch in batches
        )

    def _read_by_arrow(self, ranges: DataFrame) -> DataFrame:
        """Read the ``content`` of each range: ``size`` bytes starting at offset ``block``."""
        uri = self._arrow_uri()
        batch_bytes = _BYTES_PER_ARROW_BATCH

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                contents, buffered_bytes = [], 0
                for stop, row in enumerate(batch.to_pylist(), start=1):
                    with fs.open_input_file(f"{root}/{row['file_path']}") as file:
                        contents.append(file.read_at(row["size"], row["block"]))
                    if len(contents[-1]) < row["size"]:
                        raise OSError(
                            f"{row['file_path']} has shrunk since its folder was listed"
                        )
                    buffered_bytes += row["size"]
                    if buffered_bytes >= batch_bytes or stop == len(batch):
                        yield batch[stop - len(contents) : stop].append_column(
                            "content", pa.array(contents)
                        )
                        contents, buffered_bytes = [], 0

        num_partitions = (
            ranges.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
        ) // _BYTES_PER_TASK + 1
        partitioned = ranges.select("file_path", "block", "size").repartition(
            num_partitions, "file_path", "block"
        )
        return partitioned.mapInArrow(
            read_partition,
            "file_path string, block bigint, size bigint, content binary",
        ).drop("size")

    def _read_by_hadoop(
        self,
        files: DataFrame,
        file_format: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        paths = (row.file_path for row in files.select("file_path").toLocalIterator())
        scans = (
            self._scan(batch, file_format)
            for batch in iter_batches(paths, FILES_PER_PLAN.of(self.spark))
        )
        return union_in_batches(map(transform, scans), **small_row_group_options(64))

    def _scan(self, file_paths: list[str], file_format: str) -> DataFrame:
        """Load files with Spark's ``file_format`` reader and add their relative ``file_path``."""
        mount_table = f"crivo{uuid.uuid4().hex}"
        mounts = {}
        locations = []
        path_mapping = []
        for index, file_path in enumerate(file_paths):
            fs_uri = self._system
            read_path = f"{self._root}/{file_path}"
            if _HIDDEN_FILE_PATTERN.search(file_path):
                mounts[
                    f"fs.viewfs.mounttable.{mount_table}.link./{mount_table}-{index}"
                ] = fs_uri + quote(read_path)
                fs_uri = f"viewfs://{mount_table}"
                read_path = f"/{mount_table}-{index}"
            locations.append(fs_uri + filesystem.escape_glob(read_path))
            path_mapping.append((read_path, file_path))

        reader = self.spark.read.format(file_format).options(
            recursiveFileLookup=True, lineSep="\n", **mounts
        )
        with session_settings(
            self.spark, {LISTING_TASKS: self.spark.sparkContext.defaultParallelism}
        ):
            scan = reader.load(locations).select("*", "_metadata")
        encoded_path = F.regexp_replace(
            "_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", ""
        )
        with_read_path = scan.withColumn(
            "shown", F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        )
        return with_read_path.join(
            F.broadcast(
                local_frame(self.spark, path_mapping, "shown string, file_path string")
            ),
            "shown",
        )


def _lines_to_ranges(lines: DataFrame) -> DataFrame:
    """Group consecutive lines from Spark's splittable text reader into blocks, restoring the bytes it strips.

    The lines do not reveal whether a file had a byte-order mark (BOM) or a trailing newline. Both are inferred by
    comparing the file size with the total size of the newline-terminated lines: a BOM adds three bytes, and a missing
    trailing newline subtracts one.
    """
    line_group = F.expr(f"line_id div {LINES_PER_BLOCK.of(lines.sparkSession)} run")
    block_text = F.concat(
        F.array_join(collect_sorted(F.col("value"), "line_id"), "\n"), F.lit("\n")
    )
    blocks = materialize(
        lines.select(
            "file_path", "_metadata.file_size", "_metadata.file_block_start", "value"
        )
        .withColumn("line_id", F.monotonically_increasing_id())
        .groupBy(
            "file_path",
            "file_size",
            F.struct("file_block_start", line_group).alias("block"),
        )
        .agg(block_text.cast("binary").alias("content")),
        bulky=True,
    )
    size_diff = F.max("file_size") - F.sum(F.octet_length("content"))
    boundary_blocks = blocks.groupBy("file_path").agg(
        F.when(size_diff > 0, F.min("block")).alias("marked_block"),
        F.when(size_diff.isin(-1, 2), F.max("block")).alias("unended_block"),
    )
    bom = F.when(
        F.col("block") == F.col("marked_block"), F.lit(BYTE_ORDER_MARK)
    ).otherwise(F.lit(b""))
    body = F.expr(
        "substring(content, 1, octet_length(content) - int(block <=> unended_block))"
    )
    return lookup_join(blocks, boundary_blocks, ["file_path"]).select(
        "file_path", "block", F.concat(bom, body).alias("content")
    )
