"""Tests comparing the CSV tree readers with a pure-Python reference reader. The malformed files are synthetic."""

from codecs import BOM_UTF8
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crivo.errors import AuditInputError, MissingColumnsError, NoValidOwnerError
from crivo.operators.catalog import (
    DICTIONARY_COLUMNS,
    EXTRAS,
    REQUIRED_COLUMNS,
    cast_lines,
)
from crivo.queries import loading, sql
from crivo.runtime.frames import local_frame
from crivo.sources.csv_trees import (
    describe_files,
    read_tree_from_table,
    read_tree_from_folder,
)
from crivo.sources.dictionaries import DictionaryFiles, DictionaryFolder
from crivo.sources.sample_files import SampleFiles
from tests import plain_csv
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    fetch_sql_rows,
    collect_tuples,
    write_tree,
)

CELL_COLUMNS = ("schema_name", "table_name", "record_no", "column_name", "cell_text")
HEADER = ";".join(REQUIRED_COLUMNS).upper()


def read_stored_files(folder, table):
    return {
        row["file_path"]: row["file_bytes"]
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }


def generate_random_files(count):
    """Generate short CSVs full of quotes, delimiters and line endings, with headers wide enough to keep many valid."""
    rng = Random(3)
    path_templates = ["s/t{}.csv", "s/t{}.csv", "s/_t{}.csv", ".s/_a é%/t{}.csv"]
    tokens = [
        b'"',
        b'""',
        b'"x\n\n\n\ny"',
        b",",
        b";",
        b"\n",
        b"\n",
        b"\r\n",
        b"\ra",
        b"a",
        b" ",
        "é".encode(),
    ]
    return {
        rng.choice(path_templates).format(n): rng.choice([b"", BOM_UTF8])
        + rng.choice([b"", b"A,B,C,D,E,F\n", b'A;"B\nB";C;D;A\r\n'])
        + b"".join(rng.choices(tokens, k=rng.randrange(30)))
        + rng.choice([b"", b"", b"\x93", b"\x81", b"\r"])
        for n in range(count)
    }


@pytest.fixture(scope="module")
def plain_catalog(spark, odd_folder):
    lines = plain_csv.parse_dictionary_lines(
        read_stored_files(odd_folder, "dictionary_files")
    )
    schema = "line_no bigint, " + ", ".join(
        f"{name} string" for name in ("schema_name", *DICTIONARY_COLUMNS)
    )
    return cast_lines(
        local_frame(spark, [tuple(line.values()) for line in lines], schema)
    ).toArrow()


@pytest.fixture(scope="module")
def restated_on_files(odd_folder, plain_catalog):
    """Return a function that runs SQL on the reference reader's output instead of the export and fetched rows."""
    connection = connect_duckdb(odd_folder)
    connection.register("file_lines", plain_catalog)
    cells = plain_csv.parse_sample_cells(read_stored_files(odd_folder, "sample_files"))
    connection.register("file_cells", pa.Table.from_pylist(cells))
    connection.execute(
        "CREATE TABLE typed_lines AS SELECT *, NULL::TIMESTAMP AS exported_at FROM file_lines"
    )
    connection.execute(
        """CREATE TABLE fetched_rows AS SELECT record_no AS row_seq, upper(schema_name) AS scope,
        table_name AS table_key, NULL::TIMESTAMP AS fetched_at,
        [{'column_name': column_name, 'cell_text': cell_text}] AS cells FROM file_cells"""
    )
    source_overrides = "-- Reads catalog from kept_catalog.\n-- Reads scanned_candidates from candidates_by_schema.\n"
    existing_tables = ["typed_lines", "fetched_rows"]
    return lambda query: fetch_sql_rows(
        connection, sql.with_dependencies(source_overrides + query, existing_tables)
    )


def test_detected_dialects_match_reference(spark, odd_folder):
    expected = [
        {**row, "source": table}
        for table in ("dictionary_files", "sample_files")
        for row in plain_csv.detect_dialects(read_stored_files(odd_folder, table))
    ]
    assert_same_rows(loading.csv_dialect_detect(spark, odd_folder), expected)


def test_dictionary_file_statuses_match_reference(spark, odd_folder):
    expected = plain_csv.get_dictionary_statuses(
        read_stored_files(odd_folder, "dictionary_files")
    )
    assert len({row["status"] for row in expected}) == 5
    assert_same_rows(loading.catalog_file_validation(spark, odd_folder), expected)


def test_loaded_catalog_matches_reference(spark, odd_folder, plain_catalog):
    assert_same_rows(
        loading.catalog_files_load(spark, odd_folder), plain_catalog.to_pylist()
    )


def test_loaded_sample_cells_match_reference(spark, odd_folder):
    expected = plain_csv.parse_sample_cells(
        read_stored_files(odd_folder, "sample_files")
    )
    assert_same_rows(loading.sample_files_load(spark, odd_folder), expected)


def test_dictionary_folder_matches_table_source(
    spark, odd_folder, plain_catalog, tmp_path, either_route
):
    files = read_stored_files(odd_folder, "dictionary_files")
    loaded = DictionaryFolder(write_tree(tmp_path / "50% [a+b]", files)).load(spark)
    assert_same_rows(loaded.files, plain_csv.get_dictionary_statuses(files))
    assert_same_rows(cast_lines(loaded.lines).drop(EXTRAS), plain_catalog.to_pylist())


def test_dictionary_folder_includes_hidden_paths(spark, tmp_path):
    files = {
        "_old/metadados_a.csv": f"{HEADER}\nA;T".encode(),
        "b/.metadados_b.csv": b"x",
        "_SUCCESS": b"",
    }
    loaded = DictionaryFolder(write_tree(tmp_path / "_root", files)).load(spark)
    assert_same_rows(loaded.files, plain_csv.get_dictionary_statuses(files))


def test_extra_fields_are_tracked_per_source_file(spark):
    files = {
        "metadados_a.csv": f" nota ;{HEADER};Column_Id;NOTA;is_pk;Obsoleto;ROW_COUNT\n"
        + '" x;";A;T;1;C;D;Y;N;;3.9;y;S;z\n;A',
        "metadados_b.csv": f"{HEADER}\nB",
    }
    rows = [(path, text.encode()) for path, text in files.items()]
    files_df = local_frame(spark, rows, "file_path string, file_bytes binary")
    catalog_df = cast_lines(
        DictionaryFiles(files_df).load(spark).lines, ["obsoleto", "unheard_of"]
    )
    assert collect_tuples(catalog_df, "schema_name", "line_no", EXTRAS) == [
        ("a", 1, [("NOTA", " x;"), ("COLUMN_ID", "3"), ("ROW_COUNT", "0")]),
        ("a", 2, [("NOTA", None), ("COLUMN_ID", "0"), ("ROW_COUNT", "0")]),
        ("b", 1, []),
    ]


@pytest.mark.parametrize("origin", ["folder", "hadoop", "table"])
def test_fuzzed_csv_parsing_matches_reference(
    spark, tmp_path, through_hadoop, either_route, origin
):
    files = {
        **generate_random_files(300),
        "s/marked.csv": "A;B\n1;é\n2;ã".encode("utf-8-sig"),
        "s/only_a_mark.csv": BOM_UTF8,
        "s/open_header.csv": b'A,"B\n' + b"1,2\n" * 400,
        "s/late_header.csv": b"\r\n" * 400 + b'A,B\n1,"2\n' + b"3,4\n" * 400,
        "_old/long_lines.csv": b"A\n"
        + b"".join(b"x" * size + b"\n" for size in range(55, 140)),
        "_old/.empty.csv": b"",
        "s/quotes.csv": b"A\nx" + b'"' * 101 + b"\n" + b'"' * 100 + b"\n",
        "s/late_delimiter.csv": b"A,B" + b" " * 90 + b";C;D\n1;2;3",
        "s [1]/a+b%20*.csv": b"A\n1",
        **{
            f"s/split{size}.csv": b"A\n" + b"x" * size + "🙂漢é".encode() * 9
            for size in range(16)
        },
        **{
            f"s/cut{size}.csv": b"A\n" + b"x" * size + "🙂".encode()[:3]
            for size in range(10, 16)
        },
    }
    if origin != "table":
        tree_df = read_tree_from_folder(
            spark,
            {"folder": str, "hadoop": through_hadoop}[origin](
                write_tree(tmp_path, files)
            ),
        )
    else:
        tree_df = read_tree_from_table(
            local_frame(
                spark, list(files.items()), "file_path string, file_bytes binary"
            )
        )
    assert_same_rows(describe_files(tree_df), plain_csv.detect_dialects(files))
    assert_same_rows(
        SampleFiles(tree_df).cells().toDF(*CELL_COLUMNS),
        plain_csv.parse_sample_cells(files),
    )


def test_chunks_align_with_record_boundaries_regardless_of_input_splits(
    spark, tmp_path, cramped
):
    files = {
        "s/t.csv": b"A,B\n"
        + b"".join(b'%d,"um\n""dois"",\ntr\xeas"\n' % n for n in range(200))
    }
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        tree_df = read_tree_from_folder(spark, write_tree(tmp_path, files))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tree_df.agg(F.max(F.length("text"))).first()[0] < 200
    assert_same_rows(
        SampleFiles(tree_df).cells().toDF(*CELL_COLUMNS),
        plain_csv.parse_sample_cells(files),
    )


def test_200mb_blob_is_parsed_across_partitions_in_bounded_chunks(spark):
    # Most newlines are inside quoted fields, so few line boundaries are also record boundaries.
    record = (
        '7,"'
        + "uma linha de observa\xe7\xe3o, sem aspas, das muitas que este campo tem em si\n"
        * 13
        + '"\n'
    )
    record_count = 200_000_000 // len(record)
    content = F.concat(
        F.lit(b"A,B\n"),
        F.repeat(F.lit(record.encode("latin1")).cast("string"), "id").cast("binary"),
    )
    files_df = spark.range(record_count, record_count + 1, numPartitions=1).select(
        F.lit("s/t.csv"), content
    )
    tree_df = read_tree_from_table(files_df.toDF("file_path", "file_bytes")).withColumn(
        "task", F.spark_partition_id()
    )
    partition_count, max_chunk_length = tree_df.agg(
        F.count_distinct("task"), F.max(F.length("text"))
    ).first()
    assert partition_count > 1 and max_chunk_length <= 1024 * 1024 + len(record)
    assert collect_tuples(describe_files(tree_df)) == [
        ("s/t.csv", "cp1252", ",", ["A", "B"], False, record_count)
    ]


def test_long_field_is_not_truncated(spark):
    text = 'a"b,\n' * 200_000
    content = ('T\n"' + text.replace('"', '""') + '"').encode()
    files_df = local_frame(
        spark, [("s/t.csv", content)], "file_path string, file_bytes binary"
    )
    assert collect_tuples(
        SampleFiles(read_tree_from_table(files_df)).cells(), "cell_text"
    ) == [(text,)]


def test_unified_file_takes_precedence_and_preserves_extra_columns(spark, tmp_path):
    unified_csv = f'\ufeff{HEADER};Extra\nloja;T;1;C;DATE;Y;N;;"a;\nb"\nnan;T;1;C;DATE;Y;N;;\nRH-2;T;1;C;DATE;Y;N\n'
    files = {
        "metadados.csv": unified_csv.encode(),
        "metadados_outro.csv": f"{HEADER}\nOUTRO;T".encode(),
    }
    catalog_df = cast_lines(
        DictionaryFolder(write_tree(tmp_path, files)).load(spark).lines
    )
    assert collect_tuples(catalog_df, "line_no", "schema_name", "extra") == [
        (1, "loja", "a;\nb"),
        (3, "rh_2", None),
    ]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (f"{HEADER}\n ;T\nNaN;T", NoValidOwnerError),
        ("", MissingColumnsError),
        (f'{HEADER}\nA;"T', AuditInputError),
    ],
)
def test_invalid_unified_file_raises(spark, tmp_path, content, error):
    with pytest.raises(error):
        DictionaryFolder(
            write_tree(tmp_path, {"metadados.csv": content.encode()})
        ).load(spark)


def test_missing_folder_raises_and_empty_folder_loads_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DictionaryFolder(str(tmp_path / "absent")).load(spark)
    with pytest.raises(FileNotFoundError):
        SampleFiles.from_folder(spark, str(tmp_path / "absent"))
    assert DictionaryFolder(str(tmp_path)).load(spark).lines.count() == 0
