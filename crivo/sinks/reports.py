"""Read and write audit reports.

A report is a folder of sections, partitioned as ``<section>/run_stamp=<stamp>/schema_name=<schema>/``. Each run and
schema has its own partition, and any engine can query a section's full history as a table.

Write cost scales with file count, so runs with more than ``MAX_SCHEMA_FOLDERS`` schemas use a fixed number of
``schema_name_group=<number>/`` partitions, with files sorted by schema. The partition is a hash of the schema name: see
``schema_group``. Schema partitioning can also be disabled, which produces a few files sorted by schema.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from crivo.errors import AuditInputError
from crivo.functions.data_types import stored_column
from crivo.functions.names import sanitize_identifier
from crivo.functions.text import or_empty
from crivo.runtime import filesystem
from crivo.runtime.frames import run_concurrently, local_frame
from crivo.runtime.tuning import LISTING_TASKS, session_settings
from crivo.sinks.stage_log import FAILED, SUCCESS, Stage, StageLog

logger = logging.getLogger(__name__)

# Stage name logged for each section write.
REPORT_WRITE = "report.write"

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

MAX_SCHEMA_FOLDERS = 1000
SCHEMA_GROUPS = 64

# Write cost scales with file count, not size: a megabyte of indicators spans thousands of files, too many for one task.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}
_NULL_SCHEMA_PARTITION = "schema_name=__HIVE_DEFAULT_PARTITION__"
_FULL_NAME_COLUMN = "full_schema_name"
_GROUP_COLUMN = "schema_name_group"
_BATCH_COLUMN = "schema_batch"
_UNFINISHED = "_unfinished"
_RUN_SCHEMA = (
    "status string, reason string, started_at timestamp, finished_at timestamp, "
    "sections array<struct<section string, row_count bigint, bytes_written bigint, duration_ms double>>"
)
# Most file systems allow 255 bytes.
_MAX_FOLDER_NAME_LENGTH = 200


def current_run_stamp() -> str:
    """Return the current UTC time formatted as ``yyyyMMdd_HHmm``."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M")


def schema_group(schema_name: Column) -> Column:
    """Return a schema's hash partition: the CRC-32 of its UTF-8 name, modulo ``SCHEMA_GROUPS``."""
    return (F.crc32(or_empty(schema_name)) % SCHEMA_GROUPS).cast("int")


class Report:
    """Reads and writes one run's output in a report folder. Other runs are never modified.

    ``schema_folders`` enables or disables partitioning by schema. If it is None, the schema count decides between
    per-schema and hash partitions. Schema names too long for a folder name are shortened, with the original stored in
    ``full_schema_name``. Reads restore the original name and support every layout. Each section write is recorded as
    a stage in ``log``, which several reports may share.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_stamp: str | None = None,
        file_format: str = "parquet",
        schema_folders: bool | None = None,
        log: StageLog | None = None,
    ):
        if file_format not in FORMAT_OPTIONS:
            raise AuditInputError(
                f"Unknown report format {file_format!r}; choose from {', '.join(FORMAT_OPTIONS)}"
            )
        self.spark = spark
        self.folder = folder
        self.run_stamp = run_stamp or current_run_stamp()
        self.file_format = file_format
        self.schema_folders = schema_folders
        self.log = log or StageLog(spark)
        self._name = folder.rstrip("/").rpartition("/")[2]
        self._schemas: dict[str, StructType] = {}
        self._grouped = False

    def path(self, section: str) -> str:
        return f"{self.folder}/{section}/run_stamp={self.run_stamp}"

    def has(self, section: str) -> bool:
        """Return whether this run has committed any output for ``section``."""
        return any(
            name[0] not in "._"
            for name in filesystem.child_names(self.spark, self.path(section))
        )

    def lay_out_for(self, df: DataFrame) -> None:
        """Choose the partition layout from the number of schemas in ``df``, unless it is already set.

        A run that has already written per-schema partitions keeps that layout.
        """
        if self.schema_folders is None:
            within_limit = (
                df.select("schema_name").distinct().count() <= MAX_SCHEMA_FOLDERS
            )
            self.schema_folders = within_limit or self._has_schema_folders()
            self._grouped = not self.schema_folders

    def write(
        self, sections: Mapping[str, DataFrame], batch: int | None = None
    ) -> None:
        """Write sections organized by schema. The first section determines the layout if it is not yet set.

        Writing a section twice in one run is an error, unless its schemas are written in numbered batches. Retry an
        incomplete batch with the same ``batch`` number, which overwrites it and preserves the other batches.
        """
        for df in sections.values():
            self.lay_out_for(df)
        with session_settings(
            self.spark,
            _SMALL_PARTITION_SETTINGS if self.schema_folders or self._grouped else {},
        ):
            run_concurrently(
                self.spark,
                [
                    partial(self._write_section, *section, batch)
                    for section in sections.items()
                ],
            )

    def write_notes(self, section: str, df: DataFrame) -> None:
        """Append run-level metadata, which is not partitioned by schema."""
        df = self._storable(section, df)
        self._writer(df).mode("append").save(self.path(section))

    def read(self, section: str, schema_name: str | None = None) -> DataFrame:
        """Read this run's output for ``section``, optionally filtered to one schema."""
        df = self._load(
            [self.path(section)],
            self.path(section),
            self._schemas.get(section),
            schema_name,
        )
        return (
            df
            if schema_name is None
            else df.filter(F.col("schema_name") == schema_name)
        )

    def read_all_runs(self, section: str) -> DataFrame:
        """Read ``section`` across all runs in the report folder, including each row's ``run_stamp``."""
        root = f"{self.folder}/{section}"
        filesystem.require_folder(self.spark, root)
        runs_by_layout = defaultdict(list)
        for name in filesystem.child_names(self.spark, root):
            if name.startswith("run_stamp="):
                children = filesystem.child_names(self.spark, f"{root}/{name}")
                for layout in {
                    child.rpartition("=")[0]
                    for child in children
                    if child[0] not in "._"
                }:
                    runs_by_layout[layout].append(f"{root}/{name}")
        if not runs_by_layout:
            raise FileNotFoundError(f"No run has written to {root}")
        layout_dfs = (
            self._load(run_paths, root) for run_paths in runs_by_layout.values()
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            layout_dfs,
        )

    def require_unused_stamp(self) -> None:
        """Raise if output already exists for this run stamp. Failure records in ``runs`` are ignored."""
        sections = set(filesystem.child_names(self.spark, self.folder)) - {"runs"}
        if any(
            filesystem.exists(self.spark, self.path(section)) for section in sections
        ):
            raise AuditInputError(
                f"{self.folder} already holds a run stamped {self.run_stamp}; choose another stamp"
            )

    @contextmanager
    def recorded_run(self) -> Iterator[None]:
        """Record the block's status (SUCCESS or FAILED) and any failure reason in ``runs``. Exceptions propagate.

        The record lists the ``sections`` written, with their row counts, sizes and durations.
        """
        self.require_unused_stamp()
        started_at = datetime.now(timezone.utc)
        try:
            yield
        except Exception as error:
            self._record(started_at, FAILED, f"{type(error).__name__}: {error}")
            raise
        self._record(started_at, SUCCESS, None)

    def _record(self, started_at: datetime, status: str, reason: str | None) -> None:
        logger.info("Run %s of %s: %s", self.run_stamp, self.folder, status)
        stages = (stage for stage in self.log.stages if stage.report == self._name)
        sections = [
            (
                stage.section.lower(),
                stage.row_count,
                stage.bytes_written,
                stage.duration_ms,
            )
            for stage in stages
        ]
        run_record = status, reason, started_at, datetime.now(timezone.utc), sections
        self.write_notes("runs", local_frame(self.spark, [run_record], _RUN_SCHEMA))

    def _has_schema_folders(self) -> bool:
        runs = map(self.path, filesystem.child_names(self.spark, self.folder))
        return any(
            name.startswith("schema_name=")
            for run in runs
            for name in filesystem.child_names(self.spark, run)
        )

    def _load(
        self,
        paths: list[str],
        root: str,
        schema: StructType | None = None,
        schema_name: str | None = None,
    ) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format], basePath=root
        )
        with session_settings(
            self.spark, {LISTING_TASKS: self.spark.sparkContext.defaultParallelism}
        ):
            if schema is None:
                # Force string types, since type inference would read a schema named 007 as the integer 7.
                inferred_df = reader.load(paths)
                string_columns = {"schema_name", "run_stamp"}.intersection(
                    inferred_df.columns
                )
                schema = inferred_df.withColumns(
                    dict.fromkeys(string_columns, F.lit(""))
                ).schema
            df = reader.schema(schema).load(paths).select(*map(stored_column, schema))
        if _GROUP_COLUMN in schema.names and schema_name is not None:
            df = df.filter(F.col(_GROUP_COLUMN) == schema_group(F.lit(schema_name)))
        df = df.drop(_GROUP_COLUMN, _BATCH_COLUMN)
        if _FULL_NAME_COLUMN in schema.names:
            df = df.withColumn(
                "schema_name", F.coalesce(_FULL_NAME_COLUMN, "schema_name")
            ).drop(_FULL_NAME_COLUMN)
        return df.fillna({"schema_name": ""}) if "schema_name" in schema.names else df

    def _write_section(self, section: str, df: DataFrame, batch: int | None) -> None:
        with self.log.stage(REPORT_WRITE, self._name, section.upper()) as stage:
            stage.column_count = len(df.columns)
            if self.schema_folders:
                self._write_folders(section, df, stage, resume=batch is not None)
            elif batch is None:
                self._write_sorted(section, df, stage, self.path(section))
            else:
                staging_root = f"{self.folder}/{_UNFINISHED}"
                staging_folder = filesystem.UniqueFolder(
                    self.spark, staging_root, section
                )
                self._write_sorted(section, df, stage, staging_folder.path)
                staging_folder.publish(
                    f"{self.path(section)}/{_BATCH_COLUMN}={batch}", staging_root
                )
            stage.bytes_written = filesystem.total_bytes(self.spark, self.path(section))

    def _write_folders(
        self, section: str, df: DataFrame, stage: Stage, resume: bool
    ) -> None:
        # Rebalancing keeps a small schema in one file and splits a large one across tasks.
        df = self._storable(
            section, _with_folder_names(df.hint("rebalance", "schema_name"))
        )
        with stage.counting(df) as observed_df:
            writer = self._writer(observed_df)
            if resume:
                writer = writer.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                )
            writer.save(self.path(section), partitionBy="schema_name")
        if not filesystem.has_subfolders(self.spark, self.path(section)):
            self._writer(df.drop("schema_name").limit(0)).save(
                f"{self.path(section)}/{_NULL_SCHEMA_PARTITION}"
            )

    def _write_sorted(
        self, section: str, df: DataFrame, stage: Stage, path: str
    ) -> None:
        partition_cols = [_GROUP_COLUMN] if self._grouped else []
        sort_cols = [*partition_cols, "schema_name"]
        if self._grouped:
            df = df.withColumn(_GROUP_COLUMN, schema_group(F.col("schema_name")))
        df = self._storable(section, df.hint("rebalance", sort_cols[0]))
        with stage.counting(df) as observed_df:
            self._writer(observed_df.sortWithinPartitions(*sort_cols)).save(
                path, partitionBy=partition_cols or None
            )
        if self._grouped and not filesystem.has_subfolders(self.spark, path):
            self._writer(df.drop(_GROUP_COLUMN).limit(0)).save(
                f"{path}/{_GROUP_COLUMN}=0"
            )

    def _storable(self, section: str, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for the output format and cache its schema. For CSV, nested columns are serialized as JSON."""
        if self.file_format == "csv":
            nested = [
                field
                for field in df.schema
                if isinstance(field.dataType, (ArrayType, MapType, StructType))
            ]
            df = df.withColumns(
                {field.name: F.to_json(stored_column(field)) for field in nested}
            )
        self._schemas[section] = df.schema
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )


def _with_folder_names(df: DataFrame) -> DataFrame:
    name = F.col("schema_name")
    is_too_long = F.length(F.url_encode(name)) > _MAX_FOLDER_NAME_LENGTH
    short_name = F.concat_ws(
        "-",
        F.substring(sanitize_identifier(name), 1, _MAX_FOLDER_NAME_LENGTH // 2),
        F.sha2(name, 256),
    )
    folder_name = F.when(is_too_long, short_name).otherwise(name)
    return df.withColumns(
        {_FULL_NAME_COLUMN: F.when(is_too_long, name), "schema_name": folder_name}
    )
