"""Tests for incremental data audits against full runs. All files, including the corrupt ones, are synthetic."""

import os
from dataclasses import replace

import pytest

from crivo.functions.formats import CPF
from crivo.operators.catalog import REQUIRED_COLUMNS
from crivo.plans.data_audit import ISSUES, METRICS, run_data_audit
from crivo.plans.incremental_audit import SAMPLE_FILES, run_incremental_audit
from crivo.runtime.frames import local_frame
from crivo.sources.dictionaries import DictionaryFiles, DictionaryFolder
from crivo.sources.file_sets import FilesInFolder, FilesInTable
from tests.helpers import collect_tuples, write_tree

FILE_SCHEMA = "file_path string, file_bytes binary"


def build_dictionary_files(spark, *columns: str) -> DictionaryFiles:
    lines = (
        f"LOJA;{table};0;{name};VARCHAR2;Y;N;"
        for table, name in (column.split(".") for column in columns)
    )
    content = "\n".join([";".join(REQUIRED_COLUMNS), *lines]).encode()
    return DictionaryFiles(
        local_frame(spark, [("metadados_loja.csv", content)], FILE_SCHEMA)
    )


def get_read_file_paths(report) -> list[str]:
    return [
        path
        for (path,) in collect_tuples(
            report.read(SAMPLE_FILES).filter("was_read"), "file_path"
        )
    ]


@pytest.mark.parametrize("in_folder", [False, True])
def test_dictionary_files_are_reparsed_only_when_changed(
    spark, tmp_path, monkeypatch, in_folder
):
    samples = FilesInTable(local_frame(spark, [], FILE_SCHEMA))

    def run_and_get_checked_columns(run_stamp: str, column: str) -> list[tuple]:
        dictionary = build_dictionary_files(spark, f"pessoa.{column}")
        if in_folder:
            dictionary = DictionaryFolder(
                write_tree(tmp_path / "in", dict(dictionary.files.collect()))
            )
        report = run_incremental_audit(
            spark, dictionary, samples, str(tmp_path), run_stamp=run_stamp
        )
        return collect_tuples(report.read(METRICS), "column_name")

    assert run_and_get_checked_columns("1", "NUM_CPF") == [("NUM_CPF",)]
    with monkeypatch.context() as patch:
        patch.delattr(DictionaryFolder if in_folder else DictionaryFiles, "load")
        assert run_and_get_checked_columns("2", "NUM_CPF") == [("NUM_CPF",)]
    assert run_and_get_checked_columns("3", "NUM_CEP") == [("NUM_CEP",)]


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_incremental_audit(
            spark,
            build_dictionary_files(spark),
            FilesInFolder(spark, f"{tmp_path}/absent"),
            str(tmp_path),
        )


def test_stored_files_without_timestamps_are_versioned_by_content(spark):
    file_dfs = (
        local_frame(spark, [("t.csv", content)], FILE_SCHEMA)
        for content in (b"a", b"a", b"b")
    )
    original, unchanged, modified = (
        collect_tuples(FilesInTable(df).versions()) for df in file_dfs
    )
    assert original == unchanged != modified
