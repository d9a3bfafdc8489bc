"""Test incremental merges into stored fingerprint counts against a full recomputation."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from crivo.operators.redundancy import duplicate_counts, fingerprint_counts
from crivo.plans.redundancy_ledger import RedundancyLedger
from crivo.queries.stored_tables import rolling_redundancy
from crivo.runtime.frames import local_frame, union_all
from crivo.sinks.bucketed import segments_to_merge
from crivo.sinks.versioned import VersionedTable
from tests.helpers import assert_same_rows, get_executed_plan


def generate_batch(spark, seed: int):
    rng = Random(seed)
    values = [
        None,
        " NULL",
        "a",
        " a ",
        "A",
        *(f"{i} " * rng.choice([1, 30]) for i in range(40)),
    ]
    rows = [(rng.choice(values), rng.choice(values), "") for _ in range(50)]
    return local_frame(spark, rows, "nome string, nota string, vazio string")


def test_counts_stay_exact_across_failures_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "it's a ledger")
    batches = [generate_batch(spark, seed) for seed in range(3)]
    batches.insert(1, batches[0].limit(0))
    tables_before = spark.catalog.listTables()
    for batch_id, batch_df in enumerate(batches):
        ledger = RedundancyLedger(spark, path, buckets=3 + batch_id, max_segments=2)
        if batch_id == 2:
            with monkeypatch.context() as patch, pytest.raises(AttributeError):
                patch.delattr(VersionedTable, "replace")
                ledger.add("2", {"t": batch_df})
        assert ledger.add(str(batch_id), {"t": batch_df})
    assert not ledger.add("0", {"t": batches[0]})

    full_tables = {"t": union_all(batches)}
    assert_same_rows(
        ledger.current().drop("valid_rows", "score"), duplicate_counts(full_tables)
    )
    assert_same_rows(ledger.counts(), fingerprint_counts(full_tables)[1])
    assert len(ledger.counts().inputFiles()) == 2 * 3
    assert spark.catalog.listTables() == tables_before


def test_stored_counts_are_never_shuffled(spark, tmp_path, monkeypatch, cramped):
    ledger = RedundancyLedger(spark, str(tmp_path), buckets=5)
    plans = []
    original_replace = VersionedTable.replace

    def replace_spy(table, df):
        plans.append(get_executed_plan(df))
        original_replace(table, df)

    monkeypatch.setattr(VersionedTable, "replace", replace_spy)
    for seed in range(3):
        ledger.add(
            str(seed),
            {"t": generate_batch(spark, seed)},
            {"t": generate_batch(spark, 0)} if seed == 2 else None,
        )
    assert (
        re.search(r"SortMergeJoin .*digest", plans[-1])
        and plans[-1].count("Bucketed: true") == 2
    )
    assert not re.search(r"Exchange .*digest", plans[-1])
    assert "Exchange" not in get_executed_plan(ledger.counts())


def test_retracted_rows_are_subtracted_exactly_and_can_be_reinserted(spark, tmp_path):
    ledger = RedundancyLedger(spark, str(tmp_path), buckets=2, max_segments=3)
    first, second = ({"t": generate_batch(spark, seed)} for seed in range(2))
    empty = {"t": first["t"].limit(0)}
    steps = [
        (first, None, first),
        (second, first, second),
        ({}, second, empty),
        (first, {}, first),
    ]
    for batch_id, (added, retracted, remaining) in enumerate(steps):
        ledger.add(str(batch_id), added, retracted)
        assert_same_rows(
            ledger.current().drop("valid_rows", "score"), duplicate_counts(remaining)
        )

    with pytest.raises(Exception, match=r"A value of t\.no\w+ is withdrawn more often"):
        ledger.add("too many", {}, second)
    with pytest.raises(ValueError, match="needs a table"):
        ledger.add("nothing", {})
    assert_same_rows(ledger.counts(), fingerprint_counts(first)[1])


def test_small_inserts_and_retractions_do_not_rewrite_large_segment(spark, tmp_path):
    def make_batch(start: int, stop: int):
        return {"t": spark.range(start, stop).selectExpr("md5(string(id)) AS nota")}

    def get_active_segments() -> set[str]:
        return {Path(file).parent.name for file in ledger.counts().inputFiles()}

    ledger = RedundancyLedger(spark, str(tmp_path), buckets=2, max_segments=2)
    ledger.add("large", make_batch(0, 5000))
    initial_segments = get_active_segments()
    ledger.add("purge", {}, make_batch(0, 10))
    ledger.add("small", make_batch(4995, 5005))
    active_segments = get_active_segments()
    assert initial_segments < active_segments and len(active_segments) == 2
    assert ledger.current().select("evaluated_rows", "valid_rows").first() == (
        5000,
        4995,
    )
    assert ledger.counts().selectExpr("sum(occurrences)", "count(*)").first() == (
        5000,
        4995,
    )

    obsolete_folders = {Path(folder).name for folder in ledger.obsolete_folders()}
    merged_segments = {
        folder.name for folder in (tmp_path / "counts").iterdir()
    } - active_segments
    assert len(merged_segments) == 2 and obsolete_folders == merged_segments | {
        "table_version=1",
        "table_version=2",
    }


def test_rolling_redundancy_is_empty_without_invoices(spark, data_dir, tmp_path):
    filename = "nota_fiscal.parquet"
    pq.write_table(
        pq.read_schema(data_dir / "sf0.001" / filename).empty_table(),
        tmp_path / filename,
    )
    assert rolling_redundancy(spark, str(tmp_path)).isEmpty()


def test_compaction_limits_write_amplification():
    sizes, rewritten_size = {}, 0
    for batch_id in range(1000):
        sizes[f"batch {batch_id}"] = 1
        if len(sizes) > 8:
            sizes[f"merge {batch_id}"] = sum(map(sizes.pop, segments_to_merge(sizes)))
            rewritten_size += sizes[f"merge {batch_id}"]
    # Merging all segments each time would rewrite a batch 62 times on average.
    assert sum(sizes.values()) == 1000 and rewritten_size < 10 * 1000
