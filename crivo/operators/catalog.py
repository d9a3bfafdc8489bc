"""The catalog: a data dictionary as a typed table with one row per database column.

All schemas share one catalog. Tables are keyed by ``(schema_name, table_name)``. Wherever order matters, as in
"a table's first column", rows are ordered by ``line_no``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crivo.errors import MissingColumnsError, NoValidOwnerError
from crivo.functions.data_types import stored_column
from crivo.functions.names import normalize_name, sanitize_identifier
from crivo.functions.numbers import truthy, whole_number
from crivo.functions.text import is_placeholder, or_empty, strip
from crivo.runtime.frames import isolate_codegen, local_frame, named
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import lookup_join, estimate_row_bytes
from crivo.runtime.tuning import BROADCAST_BYTES

TABLE_KEY = ("schema_name", "table_name")
COLUMN_IDENTITY = ("line_no", "schema_name", "table_name", "column_name")

REQUIRED_COLUMNS = (
    "owner",
    "table_name",
    "num_rows",
    "column_name",
    "data_type",
    "nullable",
    "default_on_null",
    "constraints",
)
OPTIONAL_NUMBERS = (
    "data_length",
    "data_scale",
    "num_nulls",
    "num_distinct",
    "avg_col_len",
)
OPTIONAL_TEXTS = ("col_comments", "tab_comments")
DICTIONARY_COLUMNS = (*REQUIRED_COLUMNS, *OPTIONAL_NUMBERS, *OPTIONAL_TEXTS)

# Extra columns that are parsed as numbers when present, and those dropped by default as reports rarely need them.
EXTRA_NUMBERS = ("column_id", "num_buckets", "table_rows", "row_count")
DEFAULT_DROPPED_COLUMNS = ("column_id", "num_buckets", "density")

# The constraint keyword that sets each key flag.
KEY_FLAGS = {"is_pk": "PRIMARY KEY", "is_fk": "FOREIGN KEY", "is_unique": "UNIQUE"}

# Extra columns vary between dictionary files, so this column stores them as (header_name, field_text) structs.
EXTRAS = "extras"

# A list of patterns, or a DataFrame with the patterns in its ``exclusion`` column.
Exclusions = Sequence[str | None] | DataFrame
_EXCLUSION = r"(?s)\A(?:([^.]*)\.)?(.*)"


def normalize_export(
    export: DataFrame,
    drop_columns: Iterable[str] = DEFAULT_DROPPED_COLUMNS,
    keep_unknown: bool = False,
) -> DataFrame:
    """Build the catalog from a unified dictionary export, which contains multiple schemas identified by owner.

    See ``export_lines`` for the errors raised, and ``cast_lines`` for the arguments.
    """
    return cast_lines(export_lines(export), drop_columns, keep_unknown)


def export_lines(export: DataFrame) -> DataFrame:
    """Return numbered ``split_by_owner`` lines. Raises if a required column is missing or no line has a valid owner."""
    lines = split_by_owner(export)
    if lines.isEmpty():
        raise NoValidOwnerError()
    return lines if "line_no" in lines.columns else _add_line_numbers(lines)


def split_by_owner(export: DataFrame) -> DataFrame:
    """Filter an export to the lines with a valid owner, and derive ``schema_name`` from the owner."""
    lines = export.toDF(*[name.strip().lower() for name in export.columns])
    require_columns(lines, REQUIRED_COLUMNS)
    return lines.filter(~is_placeholder("owner", ("", "nan"))).withColumn(
        "schema_name", F.lower(sanitize_identifier(F.upper("owner")))
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def cast_lines(
    lines: DataFrame,
    drop_columns: Iterable[str] = DEFAULT_DROPPED_COLUMNS,
    keep_unknown: bool = False,
) -> DataFrame:
    """Cast dictionary lines that already have ``line_no`` and ``schema_name`` to catalog types. Supports streaming.

    Key flags are always derived from the constraint text. Extra columns pass through unless listed in
    ``drop_columns``, where unknown names are ignored. A missing or unparseable number becomes 0, or stays null with
    ``keep_unknown`` so that rules can distinguish unknown from zero.
    """
    input_columns = set(lines.columns)

    def cast_string(name: str) -> Column:
        return (F.col(name) if name in input_columns else F.lit(None)).cast("string")

    def parse_number(name: str) -> Column:
        parsed = isolate_codegen(whole_number(cast_string(name)))
        return parsed if keep_unknown else F.coalesce(parsed, F.lit(0))

    num_rows = parse_number("num_rows")
    if keep_unknown:
        without_separators = whole_number(
            F.translate(cast_string("num_rows"), ".,", "")
        )
        num_rows = F.coalesce(
            num_rows,
            without_separators,
            parse_number("table_rows"),
            parse_number("row_count"),
        )
    constraint_text = F.upper(or_empty(cast_string("constraints")))

    typed_columns = {
        "line_no": F.col("line_no").cast("bigint"),
        "schema_name": F.col("schema_name"),
        "owner": or_empty(normalize_name(cast_string("owner"))),
        **{
            name: or_empty(strip(cast_string(name)))
            for name in ("table_name", "column_name", "data_type")
        },
        **{name: parse_number(name) for name in ("data_length", "data_scale")},
        **{name: truthy(cast_string(name)) for name in ("nullable", "default_on_null")},
        "num_rows": num_rows,
        **{
            name: parse_number(name)
            for name in ("num_nulls", "num_distinct", "avg_col_len")
        },
        **{name: cast_string(name) for name in ("constraints", *OPTIONAL_TEXTS)},
        **{
            flag: constraint_text.contains(keyword)
            for flag, keyword in KEY_FLAGS.items()
        },
    }
    dropped_columns = {name.strip().lower() for name in drop_columns}
    for field in lines.schema:
        if field.name == EXTRAS and isinstance(field.dataType, ArrayType):
            typed_columns[EXTRAS] = _typed_extras(dropped_columns)
        elif field.name not in typed_columns:
            typed_columns[field.name] = (
                parse_number(field.name)
                if field.name in EXTRA_NUMBERS
                else stored_column(field)
            )
    return lines.select(
        *[
            value.alias(name)
            for name, value in typed_columns.items()
            if name not in dropped_columns
        ]
    )


def restore_dropped_columns(catalog: DataFrame) -> DataFrame:
    """Add missing optional columns with default values (0 or null), so that every operator accepts the catalog."""
    require_columns(catalog, ("line_no", "schema_name", *REQUIRED_COLUMNS, *KEY_FLAGS))
    defaults = {
        **dict.fromkeys(OPTIONAL_NUMBERS, F.lit(0).cast("bigint")),
        **dict.fromkeys(OPTIONAL_TEXTS, F.lit(None).cast("string")),
    }
    return catalog.withColumns(
        {name: value for name, value in defaults.items() if name not in catalog.columns}
    )


def exclude_tables(catalog: DataFrame, patterns: Exclusions) -> DataFrame:
    """Filter out the catalog's tables that match an exclusion pattern.

    A pattern is ``FRAGMENT``, ``*.FRAGMENT`` or ``OWNER.FRAGMENT``, and is case-insensitive. The fragment is matched
    as a literal substring of the table name, without wildcards. Patterns without a fragment are ignored.

    Each name is exploded into all its substrings of each fragment length, which are equi-joined to the fragments.
    This avoids a cross join of tables and patterns, so it scales to any number of either.
    """
    if not isinstance(patterns, DataFrame):
        if not patterns:
            return catalog
        patterns = local_frame(
            catalog.sparkSession,
            [(pattern,) for pattern in patterns],
            "exclusion string",
        )
    owner, fragment = (
        normalize_name(F.regexp_extract("exclusion", _EXCLUSION, group))
        for group in (1, 2)
    )
    scope = F.when(owner == "", "*").otherwise(owner)
    fragments = patterns.select(
        scope.alias("scope"), fragment.alias("fragment")
    ).filter("fragment != ''")
    lengths, estimated_bytes = fragments.agg(
        F.collect_set(F.length("fragment")), F.sum(estimate_row_bytes(fragments))
    ).first()
    if not lengths:
        return catalog

    keyed_catalog = catalog.withColumn("_table_key", F.upper("table_name"))
    substrings = (
        keyed_catalog.select("owner", "_table_key")
        .distinct()
        .withColumn("length", F.explode(F.lit(lengths)))
        .filter("length <= length(_table_key)")
        .withColumn(
            "start", F.expr("explode(sequence(1, length(_table_key) - length + 1))")
        )
        .selectExpr(
            "*",
            "substr(_table_key, start, length) fragment",
            "explode(array('*', owner)) scope",
        )
    )
    can_broadcast = estimated_bytes <= BROADCAST_BYTES.of(catalog.sparkSession)
    matched = lookup_join(
        substrings, fragments, ["scope", "fragment"], "left_semi", can_broadcast
    )
    excluded = matched.select("owner", "_table_key").distinct()
    return lookup_join(keyed_catalog, excluded, excluded.columns, "left_anti").select(
        *map(named, catalog.columns)
    )


def _typed_extras(dropped_columns: set[str]) -> Column:
    def normalize_entry(entry: Column) -> Column:
        number = F.coalesce(whole_number(entry["field_text"]), F.lit(0)).cast("string")
        is_number = F.lower(entry["header_name"]).isin(*EXTRA_NUMBERS)
        return F.when(is_number, entry.withField("field_text", number)).otherwise(entry)

    return F.transform(
        F.filter(
            EXTRAS, lambda entry: ~F.lower(entry["header_name"]).isin(*dropped_columns)
        ),
        normalize_entry,
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` ordered by table, column position (if available) and name. The numbers are not consecutive."""
    position = (
        [whole_number(F.col("column_id").cast("string"))]
        if "column_id" in lines.columns
        else []
    )
    ordered = lines.orderBy(*TABLE_KEY, *position, "column_name")
    return materialize(
        ordered.withColumn("line_no", F.monotonically_increasing_id() + 1)
    )
