"""Discover what the data dictionary does not declare: candidate keys, foreign keys, and near-duplicate tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crivo.functions.names import normalize_name
from crivo.functions.text import fingerprint, nullify_placeholders
from crivo.operators.catalog import TABLE_KEY, Exclusions, exclude_tables
from crivo.operators.issues import issues_for_codes
from crivo.operators.rules import NO_PRIMARY_KEY
from crivo.runtime.frames import local_frame, named, union_all
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import fits_broadcast, lookup_join, salted_join, top_n_per_group
from crivo.sources.samples import CELL_KEY, SAMPLE_KEY, FetchedRows

_NUMBER_CELL = "struct<column_no int, is_key boolean, value bigint>"
_WITNESSES_PER_COLUMN = 16


def find_candidate_keys(catalog: DataFrame, samples: FetchedRows) -> DataFrame:
    """Find one- and two-column candidate keys for each table without a primary key.

    A candidate key is populated and unique across all sampled rows. Rows are deduplicated first, and a table needs at
    least two distinct rows. A pair is returned only if neither column is a key by itself. ``second_column`` is empty
    for single-column keys.
    """
    issues = issues_for_codes(catalog, [NO_PRIMARY_KEY])
    no_pk_tables = materialize(
        issues.selectExpr(
            "line_no", *TABLE_KEY, "owner scope", "upper(table_name) table_key"
        )
    )
    columns = lookup_join(
        _column_names(catalog), no_pk_tables, TABLE_KEY, "inner"
    ).select("line_no", *CELL_KEY)
    sample_rows = lookup_join(
        samples.keyed(),
        no_pk_tables.select(*SAMPLE_KEY).distinct(),
        SAMPLE_KEY,
        "left_semi",
    )
    distinct_rows = sample_rows.select(*SAMPLE_KEY, "cells").distinct()
    rows = materialize(distinct_rows.withColumn("row", F.monotonically_increasing_id()))
    first_cells = (
        rows.select(*SAMPLE_KEY, "row", F.posexplode("cells").alias("place", "cell"))
        .groupBy(
            *SAMPLE_KEY, "row", normalize_name("cell.column_name").alias("column_key")
        )
        .agg(
            F.min_by(
                fingerprint(nullify_placeholders("cell.cell_text")), "place"
            ).alias("value")
        )
    )
    values = materialize(
        lookup_join(first_cells.dropna(), columns, CELL_KEY, "inner").drop(*SAMPLE_KEY)
    )

    tables = no_pk_tables.join(
        rows.groupBy(*SAMPLE_KEY).agg(F.count("*").alias("checked_rows")),
        list(SAMPLE_KEY),
    )
    profiles = (
        values.groupBy("line_no", "column_key", "value")
        .count()
        .groupBy("line_no", "column_key")
        .agg(
            F.sum("count").alias("filled"),
            F.count("*").alias("variety"),
            F.max("count").alias("commonest"),
        )
    )
    with_row_counts = lookup_join(profiles, tables, ["line_no"], "inner")
    non_null = materialize(
        with_row_counts.filter("filled = checked_rows AND checked_rows > 1")
    )
    single_keys = non_null.filter("commonest = 1").selectExpr(
        "line_no", "column_key first_column", "'' second_column"
    )
    keys = single_keys.unionByName(
        _unique_pairs(values, non_null.filter("commonest > 1"))
    )
    return lookup_join(keys, tables, ["line_no"], "inner").select(
        "line_no", *TABLE_KEY, "first_column", "second_column", "checked_rows"
    )


def discover_references(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str], min_share: float = 0.95
) -> DataFrame:
    """Find integer columns where at least ``min_share`` of the non-null values match another table's key.

    ``keys`` maps each table that has a key to its key column. ``pos`` ranks a column's referenced keys by coverage.
    Each table is scanned once, and all inclusion checks share a single shuffle of each column's distinct values.
    """
    columns, scans = [], []
    for table_name, df in tables.items():
        cells = []
        for name in (name for name, dtype in df.dtypes if dtype in ("int", "bigint")):
            is_key = F.lit(keys.get(table_name) == name)
            cells.append(
                F.struct(F.lit(len(columns)), is_key, named(name)).cast(_NUMBER_CELL)
            )
            columns.append((len(columns), table_name.upper(), name.upper()))
        scans.append(
            df.select(F.inline(F.array(*cells).cast(f"array<{_NUMBER_CELL}>")))
        )

    value_counts = (
        union_all(scans).dropna().groupBy("column_no", "is_key", "value").count()
    )
    inverted_index = value_counts.groupBy("value").agg(
        F.collect_list(F.struct("column_no", "count")).alias("holders"),
        F.collect_list(F.when(F.col("is_key"), F.col("column_no"))).alias("keys"),
    )
    # Also match each column against itself to get its total row and distinct value counts.
    matches = materialize(
        inverted_index.select(F.inline("holders"), "keys")
        .withColumn("key_no", F.explode(F.array_union("keys", F.array("column_no"))))
        .groupBy("column_no", "key_no")
        .agg(F.sum("count").alias("matched_rows"), F.count("*").alias("matched_values"))
    )
    names = local_frame(
        matches.sparkSession,
        columns,
        "column_no int, table_name string, column_name string",
    )
    totals = names.join(matches.filter("column_no = key_no"), "column_no")
    referencing = totals.selectExpr(
        "column_no", "table_name", "column_name", "matched_rows checked_rows"
    )
    referenced = totals.selectExpr(
        "column_no key_no",
        "table_name referenced_table",
        "column_name referenced_column",
        "matched_values key_values",
    )
    rank_window = Window.partitionBy("column_no").orderBy(
        F.desc("key_coverage"), "referenced_table"
    )
    return (
        matches.join(referencing, "column_no")
        .join(referenced, "key_no")
        .filter(
            F.expr("table_name != referenced_table")
            & (F.expr("matched_rows / checked_rows") >= min_share)
        )
        .withColumn("key_coverage", F.expr("matched_values / key_values"))
        .select(
            *("table_name", "column_name", "referenced_table", "referenced_column"),
            *(
                "checked_rows",
                "matched_rows",
                "matched_values",
                "key_values",
                "key_coverage",
            ),
            F.row_number().over(rank_window).alias("pos"),
        )
    )


def find_similar_tables(
    catalog: DataFrame,
    exclusions: Exclusions = (),
    min_pct: int = 70,
    min_shared: int = 3,
) -> DataFrame:
    """Find table pairs within a schema whose column names have a Jaccard similarity of at least ``min_pct`` percent.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): with column
    names sorted by ascending frequency, similar tables must share one of their first few names. Joining only on these
    prefixes avoids pairing tables on a name they all have, without missing any match.

    Excluded tables are flagged in the result. ``catalog`` is read several times.
    """
    names = materialize(_column_names(catalog))
    name_counts = names.groupBy("schema_name", "column_key").agg(
        F.count("*").alias("uses")
    )
    audited = (
        exclude_tables(catalog, exclusions)
        .select(*TABLE_KEY, F.lit(False).alias("excluded"))
        .distinct()
    )
    tables = materialize(
        lookup_join(names, name_counts, ["schema_name", "column_key"], "inner")
        .groupBy(*TABLE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "column_key")))[
                "column_key"
            ].alias("names")
        )
        .filter(F.size("names") >= min_shared)
        .join(audited, list(TABLE_KEY), "left")
        .fillna({"excluded": True})
    )

    def explode_prefixes(side: str, min_overlap: Column) -> DataFrame:
        prefix = F.slice(
            "names", 1, (F.size("names") - F.ceil(min_overlap) + 1).cast("int")
        )
        exploded = tables.select(*TABLE_KEY, F.size("names"), F.explode(prefix))
        return exploded.toDF("schema_name", side, f"{side}_size", "name")

    larger = explode_prefixes("larger", F.size("names") * min_pct / 100)
    smaller = explode_prefixes(
        "smaller", F.size("names") * 2 * min_pct / (100 + min_pct)
    )
    pairs = (
        salted_join(larger, smaller, ["schema_name", "name"], "inner")
        .filter(
            f"larger != smaller AND smaller_size <= larger_size AND 100 * smaller_size >= {min_pct} * larger_size"
        )
        .selectExpr(
            "schema_name",
            "least(larger, smaller) table_name",
            "greatest(larger, smaller) other_table",
        )
        .distinct()
    )
    can_broadcast = fits_broadcast(tables)
    others = tables.toDF("schema_name", "other_table", "other_names", "other_excluded")
    enriched_pairs = lookup_join(
        materialize(pairs), tables, TABLE_KEY, "inner", can_broadcast
    )
    return (
        lookup_join(
            enriched_pairs,
            others,
            ["schema_name", "other_table"],
            "inner",
            can_broadcast,
        )
        .withColumn(
            "shared_columns",
            F.expr("bigint(size(array_intersect(names, other_names)))"),
        )
        .withColumn(
            "all_columns", F.expr("size(names) + size(other_names) - shared_columns")
        )
        .filter(
            f"shared_columns >= {min_shared} AND 100 * shared_columns >= {min_pct} * all_columns"
        )
        .selectExpr(
            *(
                *TABLE_KEY,
                "other_table",
                "shared_columns",
                "all_columns",
                "shared_columns / all_columns similarity",
            ),
            *("excluded table_excluded", "other_excluded"),
        )
    )


def _column_names(catalog: DataFrame) -> DataFrame:
    return (
        catalog.filter("column_name != ''")
        .select(*TABLE_KEY, F.upper("column_name").alias("column_key"))
        .distinct()
    )


def _unique_pairs(values: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the pairs of ``columns`` whose combined values are unique across rows.

    Pairs are pruned on a small sample before being fully verified. Duplicates can only involve repeated values, so
    the remaining pairs are checked only on rows where both values repeat.
    """
    column_keys = ["line_no", "column_key"]
    value_keys = ["line_no", "column_key", "value"]
    cells = lookup_join(
        values,
        columns.select(*column_keys, "variety", "commonest"),
        column_keys,
        "inner",
    )
    repeated_values = (
        cells.groupBy(*value_keys)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    repeated_cells = materialize(
        lookup_join(cells, repeated_values, value_keys, "inner")
    )
    pairs = materialize(_candidate_key_pairs(repeated_cells, cells))

    first_cells = repeated_cells.selectExpr(
        "line_no", "row", "column_key first_column", "value first_value"
    )
    second_cells = repeated_cells.selectExpr(
        "line_no", "row", "column_key second_column", "value second_value"
    )
    partial_pairs = lookup_join(
        first_cells, pairs, ["line_no", "first_column"], "inner", fits_broadcast(pairs)
    )
    value_pairs = partial_pairs.join(second_cells, ["line_no", "row", "second_column"])
    duplicates = (
        value_pairs.groupBy(*pairs.columns, "first_value", "second_value")
        .count()
        .filter("count > 1")
    )
    return pairs.join(
        duplicates.select(*pairs.columns).distinct(), pairs.columns, "left_anti"
    )


def _candidate_key_pairs(repeated_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Return column pairs where each column distinguishes a sample of rows with the other's most frequent values, and
    has enough distinct values to distinguish all such rows. The work is independent of the row count.
    """
    order = [F.desc("occurrences"), "value", "row"]
    sample = top_n_per_group(
        repeated_cells, ["line_no", "column_key"], order, _WITNESSES_PER_COLUMN
    ).drop("variety")
    other_cells = cells.selectExpr(
        "line_no", "row", "column_key other", "value other_value", "variety"
    )
    return (
        sample.join(other_cells, ["line_no", "row"])
        .filter("column_key != other")
        .groupBy("line_no", "column_key", "other", "value", "other_value")
        .agg(F.expr("count(*) = 1 AND every(commonest <= variety) AS possible"))
        .selectExpr(
            "*",
            "least(column_key, other) first_column",
            "greatest(column_key, other) second_column",
        )
        .groupBy("line_no", "first_column", "second_column")
        .agg(F.every("possible").alias("possible"))
        .filter("possible")
        .drop("possible")
    )
