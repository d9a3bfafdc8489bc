"""Tests for listing and reading real directories on executors and through the Hadoop FileSystem API."""

import pytest
from pyspark.sql import functions as F

from crivo.runtime import filesystem
from crivo.runtime.tuning import FILES_PER_PLAN, session_settings
from crivo.sources import folders
from crivo.sources.csv_trees import describe_files, read_tree_from_folder
from crivo.sources.folders import ARROW_SCHEMES, Folder
from crivo.sources.sample_files import SampleFiles
from tests import plain_csv
from tests.helpers import assert_same_rows, collect_tuples, write_tree


def test_executors_list_deep_and_wide_tree_without_collecting_paths_to_driver(
    spark, tmp_path, monkeypatch
):
    files = {
        "".join(f"_{level}/" for level in range(depth)) + ".t.csv": b"A\n" * depth
        for depth in range(12)
    }
    files |= {f"wide/{number}/t.csv": b"A;B\n%d;2" % number for number in range(300)}
    root = write_tree(tmp_path, files)
    (tmp_path / "empty" / "too").mkdir(parents=True)

    df_class = type(spark.range(1))
    original_collect = type(spark.range(1)).collect
    collect_sizes = []
    monkeypatch.delattr(filesystem, "entries")
    monkeypatch.setattr(df_class, "toLocalIterator", None)
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collect_sizes.append(len(rows := original_collect(df))) or rows,
    )
    tree_df = read_tree_from_folder(spark, root)
    assert max(collect_sizes) == 1
    assert_same_rows(describe_files(tree_df), plain_csv.detect_dialects(files))
    assert not any(path.endswith(".csv") for path in tree_df.inputFiles())


def test_direct_and_hadoop_listings_match(spark, tmp_path, through_hadoop):
    write_tree(tmp_path, {"a b/é%.csv": b"12", "_x/.y": b"", "z": b"123"})
    spark.range(1).write.json(str(tmp_path / "written"))
    direct_df, hadoop_df = (
        Folder(spark, path).listing()
        for path in (str(tmp_path), through_hadoop(tmp_path))
    )
    assert_same_rows(direct_df, hadoop_df)
    assert (
        direct_df.filter(
            F.col("file_path").isin("a b/é%.csv", "_x/.y", "z", "written/_SUCCESS")
        ).count()
        == 4
    )


def test_hidden_files_load_in_bounded_batches_from_hadoop_only_path(
    spark, tmp_path, through_hadoop, monkeypatch
):
    files = {
        f"{folder}/{name}.csv": f"A\n{name}".encode()
        for folder in ("s", "_u")
        for name in ("_x", ".y", "z")
    }
    local_frame, batch_sizes = folders.local_frame, []
    monkeypatch.setattr(
        folders,
        "local_frame",
        lambda *args: batch_sizes.append(len(args[1])) or local_frame(*args),
    )
    with session_settings(spark, {FILES_PER_PLAN.key: 4, ARROW_SCHEMES: "viewfs"}):
        cells_df = SampleFiles.from_folder(
            spark, through_hadoop(write_tree(tmp_path, files))
        ).cells()
    expected = [
        (schema, name.strip("._").upper(), name)
        for schema in "su"
        for name in ("_x", ".y", "z")
    ]
    assert collect_tuples(cells_df, "scope", "table_key", "cell_text") == expected
    assert max(batch_sizes) == 4


def test_file_truncated_after_listing_raises(spark, tmp_path):
    folder = Folder(spark, write_tree(tmp_path, {"t.csv": b"A\n1\n2"}))
    listing_df = folder.listing()
    write_tree(tmp_path, {"t.csv": b"A"})
    with pytest.raises(Exception, match="has shrunk"):
        folder.read_whole(listing_df)
