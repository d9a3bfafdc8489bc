"""Build LLM prompts for undocumented tables and columns, and parse the replies into suggested comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.choices import translate
from crivo.functions.names import normalize_name
from crivo.functions.text import collapse_whitespace, ellipsize, or_empty, strip
from crivo.operators.catalog import TABLE_KEY
from crivo.operators.context import column_context, table_context
from crivo.operators.facts import comment_missing, table_facts
from crivo.operators.rules import COLUMN_COMMENT, TABLE_COMMENT
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import fits_broadcast, lookup_join

COMMENT_RULES = (COLUMN_COMMENT, TABLE_COMMENT)
COMMENT_CONFIDENCE = 0.9
MAX_DETAIL_LENGTH = 300

# Context size limits per request: characters per string and entries per list.
TEXT_LIMITS = {
    "owner": 60,
    "table_name": 80,
    "column_name": 80,
    "referenced_table": 80,
    "referenced_column": 80,
    "table_comment": 240,
    "comment_text": 180,
    "data_type": 40,
    "neighbors": 60,
    "primary_keys": 80,
    "foreign_keys": 80,
    "main_columns": 80,
    "related_tables": 80,
    "keywords": 40,
}
LIST_LIMITS = {
    "neighbors": 4,
    "primary_keys": 5,
    "foreign_keys": 5,
    "main_columns": 6,
    "related_tables": 6,
    "keywords": 12,
    "column_comments": 8,
}

_PROMPT = (
    "Você mantém o dicionário de dados de uma organização. Escreva, em uma só frase e em português do Brasil, o que "
    "a {subject} descrita abaixo significa para o negócio. Apoie-se somente no que a descrição mostra e deixe de "
    'fora tipos físicos. Devolva apenas um objeto JSON com o campo "comment".\nDescrição: '
)
PROMPTS = {
    "column": _PROMPT.format(subject="coluna"),
    "table": _PROMPT.format(subject="tabela"),
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def undocumented_columns(catalog: DataFrame) -> DataFrame:
    """Return each column of ``with_references`` that has a row missing its comment, with truncated ``context``."""
    contexts = column_context(
        catalog.withColumn("missing", comment_missing("col_comments")),
        carry=["missing"],
    )
    fields = [
        name
        for name in contexts.columns
        if name not in ("line_no", "schema_name", "missing")
    ]
    columns = contexts.groupBy(*TABLE_KEY, "column_name").agg(
        F.min(F.when(F.col("missing"), F.col("line_no"))).alias("line_no"),
        F.count_if("missing").alias("issues"),
        F.min_by(F.struct(*fields), "line_no").alias("context"),
    )
    truncated_context = F.struct(
        *[_truncate_field(F.col("context")[name], name) for name in fields]
    )
    return columns.filter(F.col("issues") > 0).withColumns(
        {"context": truncated_context, "kind": F.lit("column")}
    )


def undocumented_tables(catalog: DataFrame) -> DataFrame:
    """Return each table of ``with_references`` that lacks a comment, with truncated ``context``."""
    tables = materialize(
        table_facts(catalog).filter("undocumented").select(*TABLE_KEY, "line_no")
    )
    undocumented_rows = materialize(
        lookup_join(catalog, tables, TABLE_KEY, "left_semi", fits_broadcast(tables))
    )
    contexts = table_context(undocumented_rows, list_limit=max(LIST_LIMITS.values()))
    truncated_context = F.struct(
        *[
            _truncate_field(F.col(name), name)
            for name in contexts.columns
            if name != "schema_name"
        ]
    )
    return tables.join(contexts, list(TABLE_KEY)).select(
        *TABLE_KEY,
        F.lit(None).cast("string").alias("column_name"),
        "line_no",
        F.lit(1).cast("bigint").alias("issues"),
        truncated_context.alias("context"),
        F.lit("table").alias("kind"),
    )


def with_prompts(targets: DataFrame) -> DataFrame:
    """Add ``context_json``, ``prompt`` and a ``request_key`` hashed from only the kind and context."""
    serialized = targets.withColumn(
        "context_json", F.to_json("context", {"ignoreNullFields": "false"})
    )
    return serialized.withColumns(
        {
            "request_key": F.sha2(F.concat("kind", "context_json"), 256),
            "prompt": F.concat(translate("kind", PROMPTS), "context_json"),
        }
    )


def distinct_requests(targets: DataFrame) -> DataFrame:
    """Deduplicate requests by schema, kind and context, counting the ``issues`` each reply would resolve."""
    grouped = targets.groupBy("schema_name", "kind", "context")
    return with_prompts(
        grouped.agg(F.min("line_no").alias("line_no"), F.sum("issues").alias("issues"))
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add the ``comment`` parsed from each ``reply_text``, or '' if there is none.

    Models wrap JSON in prose and code fences, so the span between the outermost braces is parsed. Valid JSON must
    have a string field ``comment``; a non-JSON reply is used as the comment itself.
    """
    reply = or_empty("reply_text")
    span = F.col("span")
    sentinel = F.md5("span")
    json_candidate = F.nullif(
        F.regexp_extract(reply, r"(?s)\A[^{]*+(\{.*\})", 1), F.lit("")
    )
    # Spark's parsers stop after the first JSON value. To verify that the span is exactly one value, wrap it in an
    # array with a sentinel it cannot contain, and check that the sentinel is the second element.
    wrapped = F.from_json(
        F.concat(F.lit("["), span, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    parsed = replies.withColumn("span", F.coalesce(json_candidate, reply)).withColumns(
        {
            "is_json": F.get(wrapped, 1) == sentinel,
            "field": F.from_json(span, "comment variant", _STRICT_JSON)["comment"],
        }
    )
    json_comment = F.when(
        F.schema_of_variant("field") == "STRING", F.col("field").cast("string")
    )
    comment = F.when(F.col("is_json"), json_comment).otherwise(reply)
    return parsed.withColumn("comment", or_empty(strip(comment))).drop(
        "span", "is_json", "field"
    )


def suggest_comments(issues: DataFrame, replies: DataFrame | str | None) -> DataFrame:
    """Add a ``comment_fix`` struct to missing-comment issues, using the latest reply for each table or column.

    ``replies`` has ``owner`` (or ``schema_name``), ``table_name``, ``column_name`` (null for a table), ``replied_at``,
    ``reply_id``, ``reply_text`` and ``error_text``. Non-LLM replies also include ``suggested_source`` and
    ``confidence``. If there are no replies, pass a reason code instead; ``None`` defaults to LLM_DISABLED.
    """
    is_comment_issue = F.col("rule").isin(*COMMENT_RULES)
    if not isinstance(replies, DataFrame):
        return issues.withColumn(
            "comment_fix",
            F.when(is_comment_issue, _comment_fix("", replies or "LLM_DISABLED")),
        )
    if "suggested_source" not in replies.columns:
        replies = replies.withColumns(
            {"suggested_source": F.lit("LLM"), "confidence": F.lit(COMMENT_CONFIDENCE)}
        )

    join_keys = {
        "scope": normalize_name(
            "schema_name" if "schema_name" in replies.columns else "owner"
        ),
        "table_key": normalize_name("table_name"),
        "column_key": or_empty(normalize_name("column_name")),
    }
    rule = F.when(F.isnull("column_name"), TABLE_COMMENT).otherwise(COLUMN_COMMENT)
    reply = F.struct("reply_text", "error_text", "suggested_source", "confidence")
    latest_replies = (
        replies.withColumns({**join_keys, "rule": rule})
        .groupBy(*join_keys, "rule")
        .agg(F.max_by(reply, F.struct("replied_at", "reply_id")).alias("reply"))
    )
    success = _comment_fix(
        F.col("comment"), F.col("suggested_source"), F.col("confidence")
    )
    failure = _comment_fix(
        "",
        "LLM_ERROR",
        detail=ellipsize(collapse_whitespace("error_text"), MAX_DETAIL_LENGTH),
    )
    outcome = F.when(F.col("comment") != "", success).when(
        F.col("error_text") != "", failure
    )
    outcomes = parse_replies(latest_replies.select("*", "reply.*")).select(
        *join_keys, "rule", outcome.alias("comment_fix")
    )
    joined = lookup_join(issues.withColumns(join_keys), outcomes, [*join_keys, "rule"])
    fix = F.when(
        is_comment_issue, F.coalesce("comment_fix", _comment_fix("", "LLM_NO_RESULT"))
    )
    return joined.select(*issues.columns, fix.alias("comment_fix"))


def _comment_fix(
    value: Column | str,
    source: Column | str,
    confidence: Column | float = 0.0,
    detail: Column | str = "",
) -> Column:
    fields = {
        "suggested_value": value,
        "suggested_source": source,
        "confidence": confidence,
        "detail": detail,
    }
    return F.struct(
        *[F.lit(field_value).alias(name) for name, field_value in fields.items()]
    )


def _truncate_field(value: Column, name: str) -> Column:
    """Truncate the context field ``name`` according to ``TEXT_LIMITS`` and ``LIST_LIMITS``."""

    def truncate_item(item: Column) -> Column:
        if name == "column_comments":
            return F.struct(
                *[
                    _truncate_field(item[field], field)
                    for field in ("column_name", "comment_text")
                ]
            )
        return ellipsize(item, TEXT_LIMITS[name]) if name in TEXT_LIMITS else item

    truncated = (
        F.transform(F.slice(value, 1, LIST_LIMITS[name]), truncate_item)
        if name in LIST_LIMITS
        else truncate_item(value)
    )
    return truncated.alias(name)
