"""Parquet datasets bucketed and sorted by a key, so that joins and aggregations on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so a folder is temporarily registered as an external table while
it is written or opened. No catalog state is kept, so any later session can use the folders.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crivo.runtime.filesystem import UniqueFolder, child_names, to_uri
from crivo.runtime.frames import estimate_size_bytes

# A segment is compacted with the smaller ones if their combined size is at least this fraction of its size.
_MERGE_SIZE_RATIO = 0.5


@dataclass(frozen=True)
class BucketedSegments:
    """Segments under ``path`` that share a schema (``fields``), a bucketing ``key`` and a number of ``buckets``."""

    spark: SparkSession
    path: str
    fields: str
    key: Sequence[str]
    buckets: int

    def write(self, df: DataFrame) -> str:
        """Write a new segment and return its name. If ``df`` is partitioned by bucket, each bucket gets one file."""
        folder = UniqueFolder(self.spark, to_uri(self.spark, self.path), "segment").path
        with self._passing_name() as table:
            df.write.bucketBy(self.buckets, *self.key).sortBy(*self.key).saveAsTable(
                table, "parquet", path=folder
            )
        return folder.rpartition("/")[2]

    def read(self, segments: Sequence[str]) -> DataFrame:
        """Read one or more segments as a single bucketed table."""
        key = ", ".join(self.key)
        root = to_uri(self.spark, self.path)
        location = f"{root}/{{{','.join(segments)}}}".replace("'", "\\'")
        with self._passing_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({self.fields}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    def size(self, segment: str) -> int:
        return estimate_size_bytes(self.read([segment]))

    def folders_except(self, segments: Collection[str]) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in child_names(self.spark, self.path)
            if name not in segments
        ]

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        table = f"crivo_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def segments_to_merge(sizes: Mapping[str, int]) -> list[str]:
    """Select segments to compact: the two smallest, then each larger one while ``_MERGE_SIZE_RATIO`` is met.

    This limits write amplification, since a large segment is rewritten only once the smaller ones have grown.
    """
    names, count = sorted(sizes, key=sizes.get), 2
    while (
        count < len(names)
        and sum(map(sizes.get, names[:count]))
        >= _MERGE_SIZE_RATIO * sizes[names[count]]
    ):
        count += 1
    return names[:count]
