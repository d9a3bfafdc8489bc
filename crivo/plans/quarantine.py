"""Split a table into clean rows that pass their format checks and quarantined rows that fail them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.operators.conformity import ColumnCheck
from crivo.operators.row_checks import with_failed_columns
from crivo.runtime.filesystem import UniqueFolder

ARCHIVE_FOLDER = "_replaced"


class QuarantineResult(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def quarantine_rows(
    df: DataFrame, row_key: str, checks: Sequence[ColumnCheck], output_folder: str
) -> QuarantineResult:
    """Write rows to ``clean`` or, with their ``failed_columns``, to ``quarantine``, deduplicated by ``row_key``.

    Each row is validated only once: the clean table is an anti join against the keys already written to quarantine.
    Both outputs are plain Parquet folders. A rerun replaces them only after both new outputs are complete, and moves
    the previous ones to ``ARCHIVE_FOLDER``.
    """
    spark = df.sparkSession
    staging_folders = {
        name: UniqueFolder(spark, output_folder, f"unfinished-{name}")
        for name in QuarantineResult._fields
    }
    invalid_rows = with_failed_columns(df, checks).filter(F.size("failed_columns") > 0)
    invalid_rows.dropDuplicates([row_key]).write.parquet(
        staging_folders["quarantine"].path
    )

    quarantined_keys = spark.read.parquet(staging_folders["quarantine"].path).select(
        F.col(row_key).alias("_held_key")
    )
    valid_rows = df.dropDuplicates([row_key]).join(
        quarantined_keys, F.col(row_key).eqNullSafe(F.col("_held_key")), "left_anti"
    )
    valid_rows.write.parquet(staging_folders["clean"].path)

    for name, staging_folder in staging_folders.items():
        staging_folder.publish(
            f"{output_folder}/{name}", f"{output_folder}/{ARCHIVE_FOLDER}"
        )
    return QuarantineResult(
        *(
            spark.read.parquet(f"{output_folder}/{name}")
            for name in QuarantineResult._fields
        )
    )
