"""Spark session builder with recommended settings for these jobs. The settings are not required for correctness."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    # Executors hold several off-heap copies of each batch. The limit is just below a power of two because Arrow
    # buffers grow by doubling.
    ARROW_BATCH_BYTES: "16000000",
    # Split up stages whose generated code is too large to JIT-compile, which can happen with dozens of checks.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of each expression takes longer than building the rules.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
