"""Table clusters and dependencies within a schema, based on inferred foreign key references.

Both functions take the output of ``with_references``. Table names are compared case-insensitively.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.operators.graphs import connected_components, reachability
from crivo.runtime.skew import shuffle_join

_NODE = ["schema_name", "node"]


def table_clusters(references: DataFrame) -> DataFrame:
    """Assign each table to a subject area: its connected component, named after the table that sorts first."""
    components = connected_components(_edges(references), within=["schema_name"])
    return shuffle_join(_tables(references), components, _NODE).select(
        "schema_name",
        F.col("node").alias("table_name"),
        F.coalesce("component", "node").alias("cluster_name"),
        F.coalesce("component_size", F.lit(1)).alias("cluster_size"),
    )


def dependency_reach(references: DataFrame) -> DataFrame:
    """Count each table's transitive dependencies and dependents, for impact analysis."""
    reach_counts = reachability(_edges(references), within=["schema_name"])
    return (
        shuffle_join(_tables(references), reach_counts, _NODE)
        .fillna(0)
        .fillna(False)
        .select(
            "schema_name",
            F.col("node").alias("table_name"),
            F.col("reaches").alias("depends_on"),
            F.col("reached_by").alias("dependents"),
            "depth",
            "in_cycle",
        )
    )


def _tables(references: DataFrame) -> DataFrame:
    return references.select(
        "schema_name", F.upper("table_name").alias("node")
    ).distinct()


def _edges(references: DataFrame) -> DataFrame:
    return references.filter("is_fk AND referenced_table IS NOT NULL").select(
        "schema_name",
        F.upper("table_name").alias("source"),
        F.col("referenced_table").alias("target"),
    )
