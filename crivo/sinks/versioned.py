"""Versioned Parquet tables that support overwrites and upserts without modifying or deleting files."""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.runtime import filesystem
from crivo.runtime.skew import lookup_join

# After this many consecutive upserts, the next one compacts the table into a full snapshot to keep reads cheap.
MAX_STACKED_UPSERTS = 16

_VERSION_COLUMN = "table_version"


class VersionedTable:
    """A table that writes each change to a new version folder and commits it with a marker in ``_commits``.

    Commits are atomic: readers never see a partial write, and an interrupted job can safely be rerun. An upsert
    writes only the affected keys. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._live: list[int] = []
        self._last_written = 0

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        base_version, *upsert_versions = live_versions
        base_df = self._load([base_version]).drop(_VERSION_COLUMN)
        if not upsert_versions:
            return base_df
        updates_df = self._load(upsert_versions)
        if len(upsert_versions) > 1:
            latest_versions_df = updates_df.groupBy(*self.key).agg(
                F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
            )
            updates_df = lookup_join(
                updates_df,
                latest_versions_df,
                [*self.key, _VERSION_COLUMN],
                "left_semi",
            )
        return self._overlay(base_df, updates_df.drop(_VERSION_COLUMN))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, "full")

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing all existing rows with matching keys. Keys need not be unique."""
        live_versions = self._live_versions()
        if not live_versions:
            self.replace(rows)
        elif len(live_versions) > MAX_STACKED_UPSERTS:
            self.replace(self._overlay(self.read(), rows))
        else:
            self._commit(rows, "upsert")

    def obsolete_folders(self) -> list[str]:
        """Return the version folders that new readers no longer need. Deletion is left to the retention policy."""
        min_live_version = min(self._live_versions(), default=0)
        return [
            self._folder(version)
            for version in self._written_versions()
            if version < min_live_version
        ]

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = lookup_join(
            base_df, updates_df.select(*self.key).distinct(), self.key, "left_anti"
        )
        return unchanged_df.select(*base_df.columns).unionByName(updates_df)

    def _commit(self, rows: DataFrame, kind: str) -> None:
        self._catch_up()
        version = self._last_written + 1
        rows.write.parquet(self._folder(version))
        filesystem.create_marker(self.spark, self._marker(version, kind))

    def _live_versions(self) -> list[int]:
        """Return the versions of the latest committed snapshot and subsequent upserts, in ascending order."""
        self._catch_up()
        return self._live

    def _catch_up(self) -> None:
        """Refresh the cached versions. List the full history only if there is no known commit to resume from."""
        if self._live and filesystem.exists(self.spark, self._folder(self._live[-1])):
            next_versions = count(self._live[-1] + 1)
            written = list(
                takewhile(
                    lambda v: filesystem.exists(self.spark, self._folder(v)),
                    next_versions,
                )
            )
            candidates = (
                (version, kind) for version in written for kind in ("full", "upsert")
            )
            commits = [
                commit
                for commit in candidates
                if filesystem.exists(self.spark, self._marker(*commit))
            ]
        else:
            written = self._written_versions()
            markers = (
                name.partition(".")
                for name in filesystem.child_names(self.spark, f"{self.path}/_commits")
            )
            commits = sorted(
                (int(version), kind)
                for version, _, kind in markers
                if version.isdigit()
            )
        self._last_written = max([*self._live, *written], default=0)
        for version, kind in commits:
            self._live = [version] if kind == "full" else [*self._live, version]

    def _marker(self, version: int, kind: str) -> str:
        return f"{self.path}/_commits/{version}.{kind}"

    def _written_versions(self) -> list[int]:
        names = filesystem.child_names(self.spark, self.path)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_VERSION_COLUMN}=")
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"

    def _load(self, versions: Sequence[int]) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )
