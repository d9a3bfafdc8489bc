"""The tax office's streaming monitors, each backfilled by replaying a stored table as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.operators.catalog import COLUMN_IDENTITY
from crivo.queries.tax_office import (
    DESCRIPTIVE_COLUMNS,
    INVOICE_CHECKS,
    INVOICE_KEY,
    INVOICE_SCHEMA,
    INVOICES,
)
from crivo.runtime.scratch import new_scratch_path
from crivo.sources.samples import FETCHED_ROWS_SCHEMA
from crivo.sources.warehouse import Warehouse
from crivo.streaming.catalog_monitor import UPDATES_SCHEMA, CatalogMonitor
from crivo.streaming.monitor import Monitor, replay_as_stream
from crivo.streaming.sample_monitor import SampleMonitor
from crivo.streaming.table_monitors import ConformityMonitor, RedundancyMonitor


def stream_daily_conformity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute invoice format conformity per issue date, handling late-arriving and redelivered records."""
    issue_day = F.coalesce("dat_emissao", "dat_recepcao").cast("date")
    monitor = ConformityMonitor(
        spark,
        new_scratch_path(spark, "monitor"),
        INVOICE_KEY,
        issue_day,
        INVOICE_CHECKS,
    )
    totals = _backfill(monitor, Warehouse(spark, folder).path(INVOICES), INVOICE_SCHEMA)
    return totals.withColumnsRenamed(
        {"period": "issue_day", "received_rows": "invoices"}
    )


def stream_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact duplication metrics for the descriptive invoice columns per month of receipt."""
    month = F.trunc(F.col("dat_recepcao").cast("date"), "month")
    monitor = RedundancyMonitor(
        spark,
        new_scratch_path(spark, "monitor"),
        INVOICE_KEY,
        month,
        DESCRIPTIVE_COLUMNS[INVOICES],
    )
    totals = _backfill(monitor, Warehouse(spark, folder).path(INVOICES), INVOICE_SCHEMA)
    return totals.withColumnRenamed("period", "month_start")


def stream_sample_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data dictionary's format checks on all sample rows and report when the last invalid value was seen."""
    warehouse = Warehouse(spark, folder)
    monitor = SampleMonitor(
        spark, new_scratch_path(spark, "monitor"), warehouse.catalog()
    )
    metric_columns = ("evaluated_rows", "valid_rows", "invalid_rows", "score")
    metrics = _backfill(monitor, warehouse.path("sample_rows"), FETCHED_ROWS_SCHEMA)
    return metrics.select(
        *COLUMN_IDENTITY, "semantic_tag", *metric_columns, "last_invalid_at"
    )


def stream_catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the design audit result for each table's latest data dictionary export."""
    monitor = CatalogMonitor(spark, new_scratch_path(spark, "monitor"))
    return _backfill(
        monitor, Warehouse(spark, folder).path("dictionary_updates"), UPDATES_SCHEMA
    )


def _backfill(monitor: Monitor, path: str, schema: str) -> DataFrame:
    parallelism = monitor.spark.sparkContext.defaultParallelism
    return monitor.catch_up(
        replay_as_stream(monitor.spark, path, schema), state_partitions=parallelism
    )
