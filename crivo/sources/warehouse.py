"""Read a site's tables from a folder where each is stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crivo.operators.catalog import normalize_export


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def catalog(self) -> DataFrame:
        """Return the typed catalog built from the ``dictionary_export`` table."""
        return normalize_export(self.table("dictionary_export"))

    def exclusions(self) -> DataFrame:
        """Return the manually maintained patterns for tables excluded from audits."""
        return self.table("table_exclusions")

    def irregular_plurals(self) -> DataFrame:
        """Return the manually maintained singular forms of words that no singularization rule covers."""
        return self.table("irregular_plurals")
