"""Thresholds for choosing execution strategies. They affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Threshold:
    """An integer threshold that can be overridden through the Spark setting ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table.
BROADCAST_BYTES = Threshold("spark.crivo.broadcastBytes", 32 * 1024 * 1024)

# Maximum rows per key in a single task. Keys with more rows are split across tasks.
ROWS_PER_SLICE = Threshold("spark.crivo.rowsPerSlice", 50_000)

# Maximum size of a CSV file parsed entirely in one task.
WHOLE_FILE_BYTES = Threshold("spark.crivo.wholeFileBytes", 4 * 1024 * 1024)

# Lines per block when a larger CSV file is read through Hadoop.
LINES_PER_BLOCK = Threshold("spark.crivo.linesPerBlock", 1009)

# Maximum tables scanned per query plan. Planning a union of thousands of scans is slow.
TABLES_PER_PLAN = Threshold("spark.crivo.tablesPerPlan", 50)

# Maximum files of a folder read through Hadoop per query plan. This also caps the file names held on the driver.
FILES_PER_PLAN = Threshold("spark.crivo.filesPerPlan", 5000)

# Maximum targets per graph in one reachability search. Each target adds one bit of state per node.
TARGETS_PER_SEARCH = Threshold("spark.crivo.targetsPerSearch", 16_384)

# By default, Spark launches one listing task per input path, and the task overhead far exceeds the listing itself.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_overrides_lock = Lock()
# Maps (session, config key) to the original value followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may overlap."""
    with _overrides_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), [spark.conf.get(key, None)]).append(
                str(value)
            )
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in settings.items():
                original, *active_overrides = _overrides.pop((spark, key))
                active_overrides.remove(str(value))
                if active_overrides:
                    _overrides[spark, key] = [original, *active_overrides]
                restored_value = [original, *active_overrides][-1]
                if restored_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, restored_value)
