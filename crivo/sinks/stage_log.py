"""Execution log recording the status, duration and data volume of each stage of a job.

Row counts come from an ``Observation`` attached to the write, so logging never triggers an extra scan.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from crivo.runtime.frames import local_frame

SUCCESS, FAILED = "SUCCESS", "FAILED"

# Top-level stage that covers the entire run.
RUN = "run"

_STAGE_SCHEMA = (
    "stage string, report string, section string, status string, started_at timestamp, finished_at timestamp, "
    "duration_ms double, row_count bigint, column_count int, bytes_written bigint, error_type string, "
    "error_message string"
)


@dataclass
class Stage:
    """A stage log entry. The caller sets whichever volume metrics apply."""

    stage: str
    report: str
    section: str
    status: str
    started_at: datetime
    finished_at: datetime | None = None
    duration_ms: float | None = None
    row_count: int | None = None
    column_count: int | None = None
    bytes_written: int | None = None
    error_type: str | None = None
    error_message: str | None = None

    @contextmanager
    def counting(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` with a count observation and set ``row_count`` on exit. The block must write the rows as is."""
        observation = Observation()
        yield df.observe(observation, F.count("*").alias("rows"))
        self.row_count = observation.get["rows"]


class StageLog:
    """Records the stages of one run. Stages may be nested or run concurrently in different threads."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.run_id = uuid.uuid4().hex
        self.stages: list[Stage] = []

    @contextmanager
    def stage(self, name: str, report: str = "", section: str = "") -> Iterator[Stage]:
        """Time the block and log it as a stage. On an exception, mark the stage FAILED and re-raise."""
        entry = Stage(name, report, section, FAILED, datetime.now(timezone.utc))
        start = time.monotonic()
        try:
            yield entry
            entry.status = SUCCESS
        except BaseException as error:
            entry.error_type, entry.error_message = type(error).__name__, str(error)
            raise
        finally:
            entry.finished_at, entry.duration_ms = datetime.now(timezone.utc), 1000 * (
                time.monotonic() - start
            )
            self.stages.append(entry)

    @contextmanager
    def saved_run(self, folder: str | None, run_stamp: str) -> Iterator[None]:
        """Log the block as the ``run`` stage. If ``folder`` is set, append all stages to it, even on failure."""
        try:
            with self.stage(RUN):
                yield
        finally:
            if folder is not None:
                self.entries().withColumn("run_stamp", F.lit(run_stamp)).coalesce(
                    1
                ).write.parquet(folder, "append")

    def entries(self) -> DataFrame:
        """Return the finished stages, each with the ``run_id`` and its report's total size in ``report_bytes``."""
        report_bytes = F.sum("bytes_written").over(Window.partitionBy("report"))
        stages_df = local_frame(
            self.spark, list(map(astuple, self.stages)), _STAGE_SCHEMA
        )
        return stages_df.withColumns(
            {"report_bytes": report_bytes, "run_id": F.lit(self.run_id)}
        )
