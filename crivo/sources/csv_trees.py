"""Read trees of CSV files from a folder or from a table with one row per file.

A tree is a DataFrame of *chunks*: consecutive complete records as decoded ``text``. Each chunk has its file's
``file_path``, ``encoding``, ``delimiter``, ``header`` and ``malformed`` flag, its own index (``piece_no``), and its
``first_record`` offset, where the header is record 0. Most files are a single chunk. Large files are split into many,
so that even one huge export with multiline fields is read in parallel across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.runtime.skew import lookup_join
from crivo.runtime.tuning import WHOLE_FILE_BYTES
from crivo.sources import csv_syntax
from crivo.sources.csv_ranges import ranges_to_chunks
from crivo.sources.folders import Folder

_CHUNK_COLUMNS = (
    "file_path",
    "encoding",
    "delimiter",
    "header",
    "malformed",
    "piece_no",
    "first_record",
    "text",
)

_RANGES_PER_WHOLE_FILE = 4
_SMALLEST_RANGE_BYTES = 16


def is_csv(path: Column | str = "file_path") -> Column:
    return F.lower(path).endswith(".csv")


def read_tree_from_table(files_df: DataFrame) -> DataFrame:
    """Read a CSV tree from a table with ``file_path`` and ``file_bytes``. Non-CSV files are treated as empty.

    The task that reads a large value only splits it into byte ranges. Other tasks decode and parse them.
    """
    size = F.octet_length("file_bytes").cast("bigint")
    step = F.lit(_range_bytes(files_df.sparkSession))
    is_large = is_csv() & (size > _whole_file_bytes(files_df.sparkSession))
    if files_df.filter(is_large).count() == 0:
        return _parse_whole_files(files_df)
    offsets_df = files_df.filter(is_large).withColumn(
        "block", F.explode(F.sequence(F.lit(0), size - 1, step))
    )
    ranges_df = offsets_df.select(
        "file_path",
        "block",
        F.substring("file_bytes", F.col("block") + 1, step).alias("content"),
    )
    return _parse_whole_files(files_df.filter(~is_large)).unionByName(
        _parse_ranges(ranges_df)
    )


def read_tree_from_folder(
    spark: SparkSession, path: str, only: str | None = None
) -> DataFrame:
    """Read a folder recursively as a CSV tree with relative paths. Set ``only`` to read a single top-level file.

    Unlike Spark's built-in readers, this includes names that start with a dot or an underscore.
    """
    folder = Folder(spark, path)
    return read_tree_from_listing(
        folder, folder.listing() if only is None else folder.listing_of(only)
    )


def read_tree_from_listing(folder: Folder, files_df: DataFrame) -> DataFrame:
    """Read a CSV tree from a subset of a folder's listing. Only the listed CSV files are opened."""
    is_readable = is_csv() & (F.col("file_size") > 0)
    is_large = is_readable & (F.col("file_size") > _whole_file_bytes(folder.spark))
    skipped_df = files_df.filter(~is_readable).select(
        "file_path", F.lit(b"").alias("file_bytes")
    )
    tree_df = _parse_whole_files(
        folder.read_whole(files_df.filter(is_readable & ~is_large)).unionByName(
            skipped_df
        )
    )
    if files_df.filter(is_large).isEmpty():
        return tree_df
    ranges_df = folder.read_ranges(
        files_df.filter(is_large), _range_bytes(folder.spark)
    )
    return tree_df.unionByName(_parse_ranges(ranges_df))


def record_count() -> Column:
    """Count the records in a chunk, excluding the header."""
    header_count = (F.col("first_record") == 0).cast("int")
    return F.greatest(F.size(csv_syntax.records("text")) - header_count, F.lit(0)).cast(
        "bigint"
    )


def describe_files(tree_df: DataFrame, label_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per file with its dialect, ``label_columns`` and number of ``records`` (null if malformed)."""
    by_file = tree_df.groupBy(
        "file_path", *label_columns, "encoding", "delimiter", "header", "malformed"
    )
    return by_file.agg(
        F.sum(F.when(~F.col("malformed"), record_count())).alias("records")
    )


def read_records(
    tree_df: DataFrame, file_filter: Column, carry: Sequence[str]
) -> DataFrame:
    """Return ``record_no``, raw ``fields`` and the ``carry`` columns per record in files matching ``file_filter``."""
    text_df = tree_df.select(
        *carry,
        "delimiter",
        "first_record",
        F.when(file_filter, F.col("text")).alias("text")
    )
    exploded_df = text_df.select(
        *carry,
        "delimiter",
        "first_record",
        F.posexplode(csv_syntax.records("text")).alias("index", "record")
    )
    numbered_df = exploded_df.withColumn(
        "record_no", F.col("first_record").cast("bigint") + F.col("index")
    )
    return numbered_df.filter("record_no > 0").select(
        *carry, "record_no", csv_syntax.split_raw_fields("record").alias("fields")
    )


def with_superseded(tree_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Flag files with duplicate keys as ``superseded``, except for the one whose path sorts last."""
    path_bounds_df = tree_df.groupBy(*key_columns).agg(
        F.max("file_path").alias("winner"), F.min("file_path").alias("loser")
    )
    joined_df = lookup_join(
        tree_df, path_bounds_df.filter("winner != loser").drop("loser"), key_columns
    )
    return joined_df.withColumn(
        "superseded", F.expr("coalesce(winner != file_path, false)")
    ).drop("winner")


def _whole_file_bytes(spark: SparkSession) -> int:
    # A file containing only a byte-order mark has no text to split into chunks.
    return max(WHOLE_FILE_BYTES.of(spark), len(csv_syntax.BYTE_ORDER_MARK))


def _range_bytes(spark: SparkSession) -> int:
    return max(
        WHOLE_FILE_BYTES.of(spark) // _RANGES_PER_WHOLE_FILE, _SMALLEST_RANGE_BYTES
    )


def _parse_whole_files(files_df: DataFrame) -> DataFrame:
    content = F.col("content")
    return (
        files_df.select(
            "file_path",
            F.when(is_csv(), F.col("file_bytes"))
            .otherwise(F.lit(b""))
            .alias("content"),
        )
        .withColumns(
            {
                "encoding": csv_syntax.encoding_name(
                    csv_syntax.is_utf8(content), csv_syntax.is_cp1252(content)
                ),
                "delimiter": csv_syntax.detect_delimiter(content),
            }
        )
        .withColumn("decoded", csv_syntax.decode(content, F.col("encoding")))
        .withColumn("text", _strip_bom(F.col("decoded")))
        .withColumns(
            {
                "header": csv_syntax.parse_header("text"),
                "piece_no": F.lit(0),
                "first_record": F.lit(0),
            }
        )
        .withColumn("malformed", ~csv_syntax.is_well_formed("text", F.size("header")))
        .select(*_CHUNK_COLUMNS)
    )


def _parse_ranges(ranges_df: DataFrame) -> DataFrame:
    return ranges_to_chunks(ranges_df, _range_bytes(ranges_df.sparkSession)).select(
        *_CHUNK_COLUMNS
    )


def _strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
