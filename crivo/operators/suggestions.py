"""Suggest fixes for design issues and generate the DDL to apply them. The DDL is never executed here."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.choices import first_match, translate
from crivo.functions.data_types import SIZED_TEXT, has_data_type
from crivo.functions.names import strip_prefix
from crivo.functions.text import build_alternation, or_empty
from crivo.operators import rules
from crivo.operators.comments import suggest_comments
from crivo.runtime.frames import with_projection_barrier, local_frame
from crivo.runtime.skew import fits_broadcast, lookup_join
from crivo.settings import DEFAULT_SETTINGS, RuleSettings

# Singular forms of irregular plurals: a mapping, or a DataFrame with ``plural_word`` and ``singular_word``.
IrregularPlurals = Mapping[str, str] | DataFrame | None

# Standard column prefixes and the data types they apply to.
PREFIX_TYPES = {
    "NUM": ("NUMBER",),
    "DAT": ("DATE", "TIMESTAMP"),
    "DSC": SIZED_TEXT,
    "TXT": ("CLOB",),
    "BIN": ("RAW", "BLOB"),
}
# Name substrings used to infer the prefix for other data types, in order of precedence.
PREFIX_HINTS = {
    "COD": ("COD", "ID"),
    "NOM": ("NOM",),
    "QTD": ("QTD", "QUANT"),
    "DAT": ("DATA", "DT"),
    "HOR": ("HORA", "HR"),
    "SIT": ("SIT",),
    "STA": ("STATUS",),
    "DSC": ("DESC",),
    "TXT": ("TXT",),
    "VLR": ("VALOR", "VL"),
    "TOT": ("TOTAL",),
    "TIP": ("TIPO",),
    "SEQ": ("SEQ",),
}
# Plural suffixes and their singular forms; the first match applies.
SINGULAR_ENDINGS = {
    "OES": "AO",
    "AES": "AO",
    "AIS": "AL",
    "NS": "M",
    "ORES": "OR",
    "IES": "Y",
    "SS": "SS",
    "S": "",
}
# Standard abbreviations for long words in table and column names.
ABBREVIATIONS = {
    "DATA": "DAT",
    "INFORMACAO": "INF",
    "INFORMACOES": "INF",
    "QUANTIDADE": "QTD",
    "NUMERO": "NUM",
    "DESCRICAO": "DSC",
    "CATEGORIA": "CAT",
    "REFERENCIA": "REF",
    "DOCUMENTO": "DOC",
    "PROCESSO": "PRO",
    "CODIGO": "COD",
    "HISTORICO": "HIS",
    "PERCENTUAL": "PER",
    "SITUACAO": "SIT",
    "STATUS": "STA",
}

# Rules fixed by a rename, grouped by object type.
TABLE_RENAMES = (rules.PLURAL_TABLE, rules.LONG_TABLE_NAME)
COLUMN_RENAMES = (rules.COLUMN_PREFIX, rules.LONG_COLUMN_NAME)
CONSTRAINT_RENAMES = (
    rules.PRIMARY_KEY_NAME,
    rules.FOREIGN_KEY_NAME,
    rules.UNIQUE_KEY_NAME,
)


def prefixed_column_name() -> Column:
    """Return the column name with the standard prefix for its type. A column named DATA becomes ``DAT_<table>``."""
    column_name = F.upper("column_name")
    base_name = strip_prefix(column_name)
    prefix = first_match(
        [
            *(
                (has_data_type(*types), prefix)
                for prefix, types in PREFIX_TYPES.items()
            ),
            *(
                (base_name.rlike(build_alternation(hints)), prefix)
                for prefix, hints in PREFIX_HINTS.items()
            ),
        ],
        otherwise="TXT",
    )
    return (
        F.when(column_name == "", "")
        .when(_is_bare_date(), F.concat(F.lit("DAT_"), F.upper("table_name")))
        .otherwise(F.concat_ws("_", prefix, base_name))
    )


def with_singular_word(df: DataFrame, irregular_plurals: IrregularPlurals) -> DataFrame:
    """Add ``singular_word``: the singular of the last word of ``table_name`` if it is irregular, otherwise null."""
    if not isinstance(irregular_plurals, DataFrame):
        if not irregular_plurals:
            return df.withColumn("singular_word", F.lit(None).cast("string"))
        word_pairs = list(irregular_plurals.items())
        irregular_plurals = local_frame(
            df.sparkSession, word_pairs, "plural_word string, singular_word string"
        )
    words_df = irregular_plurals.select("plural_word", "singular_word")
    lookup_df = words_df.groupBy("plural_word").agg(
        F.max("singular_word").alias("singular_word")
    )
    keyed_df = df.withColumn("plural_word", _last_word())
    return lookup_join(
        keyed_df, lookup_df, ["plural_word"], small=fits_broadcast(words_df)
    ).drop("plural_word")


def singular_table_name() -> Column:
    """Return the table name with its last word singularized. Requires the output of ``with_singular_word``."""
    name = F.upper("table_name")
    irregular_singular = F.concat(
        F.left(name, F.length(name) - F.length(_last_word())), "singular_word"
    )
    regular_singular = first_match(
        (
            (name.endswith(old), F.regexp_replace(name, rf"{old}\z", new))
            for old, new in SINGULAR_ENDINGS.items()
        ),
        otherwise=name,
    )
    return F.coalesce(irregular_singular, regular_singular)


def shorten_name(name_col: str, limit: int) -> Column:
    """Abbreviate the long words in a name, then truncate it to ``limit`` characters."""
    words = F.array_remove(F.split(F.upper(name_col), "_"), "")
    abbreviated = F.transform(
        words, lambda word: F.coalesce(translate(word, ABBREVIATIONS), word)
    )
    return F.substring(F.array_join(abbreviated, "_"), 1, limit)


def with_suggestions(
    issues_df: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    irregular_plurals: IrregularPlurals = None,
    replies: DataFrame | str | None = None,
) -> DataFrame:
    """Add ``column_type``, ``suggested_value``, ``suggested_source``, ``confidence`` and ``detail`` to every issue.

    Names come from rules, and comments from a generator's ``replies`` (see ``suggest_comments``). Issues that require
    a manual design decision get no suggestion.
    """
    fixes = {
        rules.COLUMN_PREFIX: (prefixed_column_name(), _prefix_confidence()),
        rules.PLURAL_TABLE: (singular_table_name(), 0.9),
        rules.LONG_TABLE_NAME: (
            shorten_name("table_name", settings.max_table_name_length),
            0.6,
        ),
        rules.LONG_COLUMN_NAME: (
            shorten_name("column_name", settings.max_column_name_length),
            0.6,
        ),
        rules.PRIMARY_KEY_NAME: _constraint_fix(settings.primary_key_prefix + "{}"),
        rules.FOREIGN_KEY_NAME: _constraint_fix(settings.foreign_key_prefix + "{}"),
        rules.UNIQUE_KEY_NAME: _constraint_fix(settings.unique_key_template),
        rules.NEGATIVE_SCALE: ("0", 0.6),
        rules.NEGATIVE_DISTINCT: ("0", 0.6),
    }
    cases = [
        (F.col("rule") == code, value, confidence)
        for code, (value, confidence) in fixes.items()
    ]
    confidence = first_match(
        ((condition, confidence) for condition, _, confidence in cases), otherwise=0.0
    )
    rule_based_columns = {
        "suggested_value": first_match(
            ((condition, value) for condition, value, _ in cases), otherwise=""
        ),
        "suggested_source": F.when(confidence > 0, "RULES").otherwise(""),
        "confidence": confidence,
        "detail": F.lit(""),
    }
    return suggest_comments(
        with_singular_word(issues_df, irregular_plurals), replies
    ).select(
        *issues_df.columns,
        F.upper("data_type").alias("column_type"),
        *[
            F.coalesce(f"comment_fix.{name}", value).alias(name)
            for name, value in rule_based_columns.items()
        ],
    )


def with_ddl(suggestions_df: DataFrame, dialect: str = "oracle") -> DataFrame:
    """Add ``ddl``: the statement that applies each suggestion, or '' if there is none. Only Oracle is supported."""
    if dialect.strip().lower() != "oracle":
        return suggestions_df.withColumn("ddl", F.lit(""))
    rule = F.col("rule")
    value = F.col("suggested_value")
    column = F.upper("column_name")
    table = F.concat_ws(".", F.nullif("owner", F.lit("")), F.upper("table_name"))
    escaped = F.replace(value, F.lit("'"), F.lit("''"))

    def build_ddl(*parts: Column | str) -> Column:
        return F.concat(*map(F.lit, (*parts, ";")))

    ddl = (
        F.when(value == "", "")
        .when(
            rule.isin(*COLUMN_RENAMES),
            build_ddl("ALTER TABLE ", table, " RENAME COLUMN ", column, " TO ", value),
        )
        .when(
            rule.isin(*TABLE_RENAMES),
            build_ddl("ALTER TABLE ", table, " RENAME TO ", value),
        )
        .when(
            rule.isin(*CONSTRAINT_RENAMES),
            build_ddl(
                "ALTER TABLE ",
                table,
                " RENAME CONSTRAINT ",
                F.upper("constraint_name"),
                " TO ",
                value,
            ),
        )
        .when(
            rule == rules.COLUMN_COMMENT,
            build_ddl("COMMENT ON COLUMN ", table, ".", column, " IS '", escaped, "'"),
        )
        .when(
            rule == rules.TABLE_COMMENT,
            build_ddl("COMMENT ON TABLE ", table, " IS '", escaped, "'"),
        )
    )
    return suggestions_df.withColumn("ddl", or_empty(ddl))


def ddl_statements(suggestions_df: DataFrame, dialect: str = "oracle") -> DataFrame:
    """Return the rows of ``with_ddl`` that have a non-empty DDL statement."""
    return with_projection_barrier(with_ddl(suggestions_df, dialect), "ddl").filter(
        F.col("ddl") != ""
    )


def _last_word() -> Column:
    return F.substring_index(F.upper("table_name"), "_", -1)


def _is_bare_date() -> Column:
    return F.expr("upper(column_name) = 'DATA' AND table_name != ''")


def _prefix_confidence() -> Column:
    return (
        F.when(F.col("column_name") == "", 0.0)
        .when(_is_bare_date(), 0.9)
        .otherwise(0.85)
    )


def _constraint_fix(template: str) -> tuple[Column, Column]:
    """Return a constraint name built from ``template`` and the table and column names, plus its confidence."""
    prefix, _, suffix = template.partition("{}")
    base_name = F.upper(
        F.concat_ws("_", "table_name", F.nullif("column_name", F.lit("")))
    )
    has_table_name = F.col("table_name") != ""
    constraint_name = F.concat(F.lit(prefix), base_name, F.lit(suffix))
    return F.when(has_table_name, constraint_name).otherwise(""), F.when(
        has_table_name, 0.8
    ).otherwise(0.0)
