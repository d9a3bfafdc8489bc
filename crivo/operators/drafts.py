"""Template-based draft comments, for deployments that cannot send their data dictionary to a language model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.choices import translate
from crivo.functions.names import strip_prefix
from crivo.operators.catalog import COLUMN_IDENTITY, TABLE_KEY
from crivo.operators.context import table_roles
from crivo.operators.facts import comment_missing
from crivo.operators.references import foreign_key_links, with_references

DRAFT_SOURCE = "DRAFT"
DRAFT_CONFIDENCE = 0.4

# Opening phrases for comments, keyed by column name prefix and by table role.
COLUMN_COMMENT_PREFIXES = {
    "BIN_": "Conteúdo binário de",
    "COD_": "Código de",
    "DAT_": "Data de",
    "DSC_": "Descrição de",
    "FLG_": "Indicador de",
    "HOR_": "Hora de",
    "IND_": "Indicador de",
    "NOM_": "Nome de",
    "NUM_": "Número de",
    "QTD_": "Quantidade de",
    "SEQ_": "Número sequencial de",
    "SIG_": "Sigla de",
    "SIT_": "Situação de",
    "STA_": "Estado de",
    "TIP_": "Tipo de",
    "TOT_": "Total de",
    "TXT_": "Texto de",
    "VLR_": "Valor de",
    "XML_": "Documento eletrônico de",
}
TABLE_COMMENT_PREFIXES = {
    "agregacao": "Consolida os totais de",
    "associacao": "Guarda os vínculos de",
    "cadastro": "Mantém o cadastro de",
    "detalhe": "Detalha os registros de",
    "log": "Guarda o histórico de",
    "referencia": "Lista os valores possíveis de",
    "transacao": "Registra as movimentações de",
}


def draft_comments(catalog: DataFrame) -> DataFrame:
    """Draft a comment for each table and each undocumented column, in the reply schema ``suggest_comments`` expects."""
    references = with_references(catalog)
    table = _humanize_name(F.col("table_name"))
    target = _humanize_name(F.col("referenced_table"))

    opening = translate(
        F.upper(F.substring("column_name", 1, 4)), COLUMN_COMMENT_PREFIXES
    )
    topic = _humanize_name(
        F.when(opening.isNull(), F.col("column_name")).otherwise(
            strip_prefix(F.col("column_name"))
        )
    )
    column_comment = (
        F.when(
            F.col("is_fk") & F.isnotnull("referenced_table"),
            F.format_string(
                "Liga o registro de %s ao registro correspondente de %s.", table, target
            ),
        )
        .when(F.col("is_pk"), F.format_string("Identifica cada registro de %s.", table))
        .otherwise(
            F.format_string(
                "%s %s no registro de %s.",
                F.coalesce(opening, F.lit("Informa")),
                topic,
                table,
            )
        )
    )
    columns = references.filter(comment_missing("col_comments")).select(
        *COLUMN_IDENTITY, column_comment.alias("comment")
    )

    fks_by_table = foreign_key_links(references).groupBy(*TABLE_KEY)
    tables = table_roles(catalog).join(
        fks_by_table.agg(
            F.min_by("referenced_table", "line_no").alias("referenced_table")
        ),
        list(TABLE_KEY),
        "left",
    )
    fk_clause = F.when(F.isnull("referenced_table"), "").otherwise(
        F.concat(F.lit(", com ligação a "), target)
    )
    table_comment = F.format_string(
        "%s %s%s.", translate("table_role", TABLE_COMMENT_PREFIXES), table, fk_clause
    )
    drafts = columns.unionByName(
        tables.select(*TABLE_KEY, table_comment.alias("comment")),
        allowMissingColumns=True,
    )

    return drafts.select(
        *TABLE_KEY,
        "column_name",
        F.current_timestamp().alias("replied_at"),
        F.xxhash64("comment").alias("reply_id"),
        F.to_json(F.struct("comment")).alias("reply_text"),
        F.lit(None).cast("string").alias("error_text"),
        F.lit(DRAFT_SOURCE).alias("suggested_source"),
        F.lit(DRAFT_CONFIDENCE).alias("confidence"),
    )


def _humanize_name(name: Column) -> Column:
    words = F.trim(F.lower(F.regexp_replace(name, r"(?U)\P{Alnum}+", " ")))
    return F.coalesce(F.nullif(words, F.lit("")), F.lit("objeto sem nome"))
