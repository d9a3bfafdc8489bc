"""Build table and column context for documentation tools and comment generators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crivo.functions.choices import first_match, or_empty_array
from crivo.functions.data_types import format_data_type
from crivo.functions.names import has_token, token_string, tokenize_name
from crivo.functions.numbers import format_decimals
from crivo.functions.text import (
    CONTEXT_PLACEHOLDERS,
    is_placeholder,
    or_empty,
    starts_with_any,
    strip,
)
from crivo.operators.catalog import COLUMN_IDENTITY, TABLE_KEY
from crivo.operators.references import foreign_key_links
from crivo.runtime.skew import (
    ordered_block_id,
    has_hot_key,
    lookup_join,
    collect_sorted,
    top_n_per_group,
)

# Name tokens used to infer a table's role, in order of precedence.
ROLE_TOKENS = {
    "log": ("LOG", "AUDIT", "AUDITORIA", "HIST", "HISTORICO", "TRILHA"),
    "detalhe": ("ITEM", "DET", "DETALHE"),
    "referencia": (
        "TIPO",
        "STATUS",
        "SITUACAO",
        "UF",
        "MUNICIPIO",
        "CATEGORIA",
        "PARAMETRO",
    ),
    "agregacao": ("RESUMO", "AGREGADO", "TOTAL", "INDICADOR", "SUMARIO"),
}
# Name prefixes of event columns and of a table's most descriptive columns.
EVENT_PREFIXES = ("DAT_", "VLR_", "STA_", "SIT_")
MAIN_COLUMN_PREFIXES = (
    "NOM_",
    "DSC_",
    "DAT_",
    "VLR_",
    "NUM_",
    "COD_",
    "SIT_",
    "STA_",
    "TIP_",
)
# Stop words: tokens with no business meaning.
STOP_TOKENS = (
    "COD",
    "NUM",
    "SEQ",
    "DAT",
    "DSC",
    "NOM",
    "VLR",
    "QTD",
    "TIP",
    "SIT",
    "STA",
    "TXT",
)

# All the ``with_references`` columns that ``table_context`` reads.
TABLE_CONTEXT_INPUTS = (
    *COLUMN_IDENTITY,
    "owner",
    "nullable",
    "num_rows",
    "is_pk",
    "is_fk",
    "referenced_table",
    "col_comments",
    "tab_comments",
)

MAX_LOOKUP_TABLE_ROWS = 200
MAX_MAIN_COLUMNS = 5
MAX_KEYWORDS = 15

_NEIGHBOR_OFFSETS = (-2, -1, 1, 2)


def table_roles(catalog: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per table with its owner, comment, counts, ``table_role`` and any extra ``aggregates``.

    The role is the Portuguese label for log, detail, lookup, summary, junction, transaction or master data.
    """
    tables = catalog.groupBy(*TABLE_KEY).agg(
        F.min_by("owner", "line_no").alias("owner"),
        _first_table_comment(),
        F.count("*").alias("catalog_rows"),
        F.count_if("is_pk").alias("pk_columns"),
        F.count_if("is_fk").alias("fk_columns"),
        F.max("num_rows").alias("row_count"),
        F.bool_or(starts_with_any(F.upper("column_name"), EVENT_PREFIXES)).alias(
            "records_events"
        ),
        *aggregates,
    )
    name_tokens = token_string("table_name")
    role = first_match(
        [
            *(
                (has_token(name_tokens, role_tokens), role)
                for role, role_tokens in ROLE_TOKENS.items()
            ),
            (
                F.expr(
                    "fk_columns >= 2 AND catalog_rows - fk_columns - pk_columns <= 2"
                ),
                "associacao",
            ),
            (F.expr("fk_columns >= 1 AND records_events"), "transacao"),
            (
                F.expr(f"fk_columns = 0 AND row_count <= {MAX_LOOKUP_TABLE_ROWS}"),
                "referencia",
            ),
        ],
        otherwise="cadastro",
    )
    return tables.withColumn("table_role", role).drop("records_events")


def main_columns(catalog: DataFrame) -> DataFrame:
    """Return each table's five most representative columns: keys first, then descriptive and non-nullable columns."""
    prefix_score = F.when(
        starts_with_any(F.upper("column_name"), MAIN_COLUMN_PREFIXES), 20
    ).otherwise(0)
    not_null_score = F.when(F.col("nullable"), 0).otherwise(5)
    columns = catalog.groupBy(
        *TABLE_KEY, F.nullif("column_name", F.lit("")).alias("name")
    ).agg(
        F.min(F.when(F.col("is_pk"), F.col("line_no"))).alias("pk_line"),
        F.min(F.when(F.col("is_fk"), F.col("line_no"))).alias("fk_line"),
        F.max(prefix_score + not_null_score).alias("score"),
    )
    order_by = [
        F.isnull("name"),
        F.asc_nulls_last("pk_line"),
        F.asc_nulls_last("fk_line"),
        F.desc("score"),
        "name",
    ]
    return _collect_top_values(
        columns, F.col("name"), order_by, MAX_MAIN_COLUMNS, "main_columns"
    )


def table_keywords(catalog: DataFrame) -> DataFrame:
    """Return the first fifteen distinct business keywords in each table's column names."""
    keywords = F.array_except(
        tokenize_name("column_name", min_length=3), F.lit(list(STOP_TOKENS))
    )
    first_occurrences = (
        catalog.select(
            *TABLE_KEY,
            "line_no",
            F.posexplode_outer(keywords).alias("place", "keyword"),
        )
        .groupBy(*TABLE_KEY, "keyword")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("place", "line_no").alias("place"),
        )
    )
    return _collect_top_values(
        first_occurrences,
        F.col("keyword"),
        [F.isnull("keyword"), "line_no", "place"],
        MAX_KEYWORDS,
        "keywords",
    )


def table_context(catalog: DataFrame, list_limit: int | None = None) -> DataFrame:
    """Return the role, keys, main columns, related tables, keywords and comments of each ``with_references`` table.

    ``list_limit`` caps the lists of keys, related tables and comments before they are collected. The input is read
    several times, so it should be materialized.
    """
    comments = (
        catalog.filter(~is_placeholder("col_comments", CONTEXT_PLACEHOLDERS))
        .groupBy(*TABLE_KEY, "column_name")
        .agg(
            F.min("line_no").alias("line_no"),
            strip(F.max_by("col_comments", "line_no")).alias("comment_text"),
        )
    )
    name = F.col("column_name")
    comment = F.struct("column_name", "comment_text")
    if list_limit is None:
        referenced_tables = collect_sorted(
            F.when(F.col("is_fk"), F.col("referenced_table")), "line_no"
        )
        context = table_roles(
            catalog,
            collect_sorted(F.when(F.col("is_pk"), name), "line_no").alias(
                "primary_keys"
            ),
            collect_sorted(F.when(F.col("is_fk"), name), "line_no").alias(
                "foreign_keys"
            ),
            F.array_distinct(referenced_tables).alias("related_tables"),
        )
        array_dfs = [
            comments.groupBy(*TABLE_KEY).agg(
                collect_sorted(comment, "line_no").alias("column_comments")
            )
        ]
    else:
        context = table_roles(catalog)
        array_dfs = [
            _collect_top_values(df, value, ["line_no"], list_limit, output_col)
            for df, value, output_col in (
                (catalog.filter("is_pk"), name, "primary_keys"),
                (catalog.filter("is_fk"), name, "foreign_keys"),
                (
                    foreign_key_links(catalog),
                    F.col("referenced_table"),
                    "related_tables",
                ),
                (comments, comment, "column_comments"),
            )
        ]
    for array_df in (*array_dfs, main_columns(catalog), table_keywords(catalog)):
        context = context.join(array_df, list(TABLE_KEY), "left")

    def fill_null_arrays(*names: str) -> list[Column]:
        return [or_empty_array(name).alias(name) for name in names]

    return context.select(
        *TABLE_KEY,
        "owner",
        "table_comment",
        "table_role",
        *fill_null_arrays(
            "primary_keys", "foreign_keys", "main_columns", "related_tables"
        ),
        "row_count",
        *fill_null_arrays("keywords", "column_comments"),
    )


def column_context(catalog: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the full data type, key flags, reference, neighbors and statistics of each ``with_references`` row."""
    null_ratio = format_decimals(F.try_divide("num_nulls", "num_rows"), 6).cast(
        "double"
    )
    add_neighbors = (
        _with_neighbors_in_blocks
        if has_hot_key(catalog, TABLE_KEY)
        else _with_neighbors
    )
    return add_neighbors(catalog).select(
        *COLUMN_IDENTITY,
        "owner",
        "table_comment",
        format_data_type().alias("data_type"),
        F.when(F.col("nullable"), "Y").otherwise("N").alias("nullable"),
        "is_pk",
        "is_fk",
        "is_unique",
        "referenced_table",
        "referenced_column",
        F.array_compact("neighbors").alias("neighbors"),
        "num_distinct",
        F.when(F.col("num_rows") > 0, null_ratio).alias("null_ratio"),
        *carry,
    )


def _collect_top_values(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    return (
        top_n_per_group(df, TABLE_KEY, order_by, limit)
        .groupBy(*TABLE_KEY)
        .agg(collect_sorted(value, "pos").alias(output_col))
    )


def _first_table_comment(window: WindowSpec | None = None) -> Column:
    first_comment = F.min_by(
        "tab_comments",
        F.when(~is_placeholder("tab_comments", CONTEXT_PLACEHOLDERS), F.col("line_no")),
    )
    return or_empty(
        strip(first_comment if window is None else first_comment.over(window))
    ).alias("table_comment")


def _neighbor_names(*partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy("line_no")
    return F.array(
        *[F.lead("column_name", offset).over(window) for offset in _NEIGHBOR_OFFSETS]
    )


def _with_neighbors(catalog: DataFrame) -> DataFrame:
    """Add ``table_comment`` and ``neighbors`` in one shuffle. A duplicate column uses its first row's neighbors."""
    column_window = Window.partitionBy(*TABLE_KEY, "column_name").orderBy("line_no")
    comment = _first_table_comment(Window.partitionBy(*TABLE_KEY))
    row_neighbors = catalog.select(
        "*", comment, _neighbor_names(*TABLE_KEY).alias("around")
    )
    return row_neighbors.withColumn("neighbors", F.first("around").over(column_window))


def _with_neighbors_in_blocks(catalog: DataFrame) -> DataFrame:
    """Skew-tolerant variant of ``_with_neighbors``, for when a table has too many catalog rows for one task.

    Neighbors are computed within each block first. Only the two rows at each block boundary have missing neighbors,
    which are filled in from the boundary rows of the table's other blocks.
    """
    with_block_ids = catalog.select(
        *COLUMN_IDENTITY, ordered_block_id(catalog, "line_no").alias("block")
    )
    block_neighbors = with_block_ids.withColumn(
        "around", _neighbor_names(*TABLE_KEY, "block")
    )
    is_boundary = F.exists("around", F.isnull)
    boundary_rows = block_neighbors.filter(is_boundary).withColumn(
        "across", _neighbor_names(*TABLE_KEY)
    )
    filled_boundary_rows = boundary_rows.withColumn(
        "around",
        F.zip_with(
            "around",
            "across",
            lambda in_block, cross_block: F.coalesce(in_block, cross_block),
        ),
    )
    neighbors = (
        block_neighbors.filter(~is_boundary)
        .unionByName(filled_boundary_rows.drop("across"))
        .groupBy(*TABLE_KEY, "column_name")
        .agg(F.min_by("around", "line_no").alias("neighbors"))
    )
    comments = catalog.groupBy(*TABLE_KEY).agg(_first_table_comment())
    return lookup_join(
        lookup_join(catalog, neighbors, [*TABLE_KEY, "column_name"]),
        comments,
        TABLE_KEY,
    )
