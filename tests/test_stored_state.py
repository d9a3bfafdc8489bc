"""Test incremental table updates from merges and streams, including restarts and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crivo.plans.catalog_refresh import StoredCatalog
from crivo.queries import sql
from crivo.queries.tax_office import (
    DESCRIPTIVE_COLUMNS,
    INVOICE_CHECKS,
    INVOICE_KEY,
    INVOICE_SCHEMA,
    INVOICES,
)
from crivo.runtime.frames import local_frame
from crivo.sinks import versioned
from crivo.sinks.versioned import VersionedTable
from crivo.sources.samples import FETCHED_ROWS_SCHEMA
from crivo.sources.warehouse import Warehouse
from crivo.streaming.catalog_monitor import UPDATES_SCHEMA, CatalogMonitor
from crivo.streaming.sample_monitor import SampleMonitor
from crivo.streaming.table_monitors import ConformityMonitor, RedundancyMonitor
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    fetch_sql_rows,
    collect_tuples,
)


def test_upsert_replaces_all_rows_per_key_and_ignores_uncommitted_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_STACKED_UPSERTS", 2)
    table = VersionedTable(spark, str(tmp_path), key=["name"])
    assert not table.exists()

    def make_df(*rows):
        return local_frame(spark, rows, "name string, number int")

    table.upsert(make_df(("a", 1), ("a", 2), ("b", 1)))
    table.upsert(make_df(("a", 3), ("c", 1)))
    make_df(("b", 9)).write.parquet(f"{tmp_path}/table_version=3")
    table.upsert(make_df(("c", 2), ("c", 3)))
    assert collect_tuples(table.read()) == [("a", 3), ("b", 1), ("c", 2), ("c", 3)]
    assert table.obsolete_folders() == []

    table.upsert(make_df(("b", 2)))
    assert collect_tuples(table.read()) == [("a", 3), ("b", 2), ("c", 2), ("c", 3)]
    assert len(table.obsolete_folders()) == 4


def test_catalog_merge_is_independent_of_update_batching(spark, odd_folder, tmp_path):
    warehouse = Warehouse(spark, odd_folder)
    updates_df = warehouse.table("dictionary_updates")
    stored_catalog = StoredCatalog(spark, str(tmp_path))
    stored_catalog.reset(warehouse.catalog())
    for parity in (1, 0, 1):
        stored_catalog.merge(updates_df.filter(F.pmod("line_no", 2) == parity))
    assert_same_rows(
        stored_catalog.read(),
        fetch_sql_rows(
            connect_duckdb(odd_folder), sql.build_query_sql("catalog_refresh_merge")
        ),
    )


def daily_conformity(warehouse, folder):
    day = F.coalesce("dat_emissao", "dat_recepcao").cast("date")
    return ConformityMonitor(warehouse.spark, folder, INVOICE_KEY, day, INVOICE_CHECKS)


def monthly_redundancy(warehouse, folder):
    month = F.trunc(F.to_date("dat_recepcao"), "month")
    return RedundancyMonitor(
        warehouse.spark, folder, INVOICE_KEY, month, DESCRIPTIVE_COLUMNS[INVOICES]
    )


def sample_checks(warehouse, folder):
    return SampleMonitor(warehouse.spark, folder, warehouse.catalog())


def catalog_audit(warehouse, folder):
    return CatalogMonitor(warehouse.spark, folder)


MONITORS = {
    "stream_daily_conformity": (
        daily_conformity,
        INVOICES,
        INVOICE_SCHEMA,
        "issue_day",
    ),
    "stream_redundancy": (monthly_redundancy, INVOICES, INVOICE_SCHEMA, "month_start"),
    "stream_sample_checks": (
        sample_checks,
        "sample_rows",
        FETCHED_ROWS_SCHEMA,
        "period",
    ),
    "stream_catalog_audit": (
        catalog_audit,
        "dictionary_updates",
        UPDATES_SCHEMA,
        "period",
    ),
}


def test_reader_sees_new_commits_without_relisting_versions(
    spark, tmp_path, monkeypatch
):
    writer, reader = (
        VersionedTable(spark, str(tmp_path), key=["id"]) for _ in range(2)
    )
    writer.replace(spark.range(2))
    assert writer.exists() and reader.exists()
    monkeypatch.delattr(versioned.filesystem, "child_names")
    writer.replace(spark.range(5, 6))
    writer.upsert(spark.range(7, 8))
    assert collect_tuples(reader.read()) == [(5,), (7,)]
