import pytest

from crivo.runtime.tuning import session_settings


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches and disable partition coalescing so small inputs span batch and partition boundaries."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    with session_settings(spark, settings):
        yield
