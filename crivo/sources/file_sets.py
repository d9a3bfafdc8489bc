"""CSV file sets that support change detection and incremental reads."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.runtime.skew import lookup_join
from crivo.sources.csv_trees import read_tree_from_table, read_tree_from_listing
from crivo.sources.folders import Folder


class FileSet(Protocol):
    def versions(self) -> DataFrame:
        """Return one row per ``file_path``, with a ``file_version`` that changes whenever the file is rewritten."""

    def tree(self, files_df: DataFrame) -> DataFrame:
        """Read the CSV tree for a subset of the rows returned by ``versions``."""


@dataclass(frozen=True)
class FilesInFolder:
    """Files under a folder, versioned by size and modification time so that change detection opens no files."""

    spark: SparkSession
    path: str

    def versions(self) -> DataFrame:
        listing_df = Folder(self.spark, self.path).listing()
        return listing_df.withColumn(
            "file_version", F.concat_ws("/", "file_size", "modified_ms")
        )

    def tree(self, files_df: DataFrame) -> DataFrame:
        return read_tree_from_listing(Folder(self.spark, self.path), files_df)


@dataclass(frozen=True)
class FilesInTable:
    """A table of ``file_path`` and ``file_bytes``, versioned by ``modified_at`` if present, or else by content hash."""

    files: DataFrame

    def versions(self) -> DataFrame:
        has_modified_at = "modified_at" in self.files.columns
        version = (
            F.col("modified_at").cast("string")
            if has_modified_at
            else F.sha2("file_bytes", 256)
        )
        # Fall back to a random UUID so that a file with a null version is always treated as changed.
        return self.files.select(
            "file_path", F.coalesce(version, F.expr("uuid()")).alias("file_version")
        )

    def tree(self, files_df: DataFrame) -> DataFrame:
        return read_tree_from_table(
            lookup_join(
                self.files, files_df.select("file_path"), ["file_path"], "left_semi"
            )
        )
