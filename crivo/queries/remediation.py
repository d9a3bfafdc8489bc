"""Remediation queries for design issues: suggested names, comments, and the DDL to apply them."""

from pyspark.sql import DataFrame, SparkSession

from crivo.operators import comments, drafts, renames, rules
from crivo.operators.catalog import COLUMN_IDENTITY, TABLE_KEY
from crivo.operators.issues import design_issues, issues_for_codes
from crivo.operators.learning import learn_column_prefixes
from crivo.operators.references import with_references
from crivo.operators.suggestions import (
    CONSTRAINT_RENAMES,
    ddl_statements,
    with_ddl,
    with_suggestions,
)
from crivo.plans.comment_generation import CommentGeneration, Generator
from crivo.runtime.scratch import new_scratch_path
from crivo.sinks.reports import Report
from crivo.sources.chat_model import ChatModel
from crivo.sources.warehouse import Warehouse

_SUGGESTION_COLUMNS = ("suggested_value", "confidence")


def suggest_column_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a compliant name for each column that lacks a standard prefix."""
    issues = issues_for_codes(Warehouse(spark, folder).catalog(), [rules.COLUMN_PREFIX])
    return with_suggestions(issues).select(
        *COLUMN_IDENTITY, "rule", *_SUGGESTION_COLUMNS
    )


def learned_column_prefixes(
    spark: SparkSession, folder: str, report_folder: str | None = None
) -> DataFrame:
    """Predict each column's prefix with a model trained on correctly named columns, rather than from its type alone.

    Writes the ``held_out_accuracy`` table to ``report_folder``, which defaults to a new shared scratch folder.
    """
    result = learn_column_prefixes(Warehouse(spark, folder).catalog())
    Report(spark, report_folder or new_scratch_path(spark, "prefixes")).write_notes(
        "held_out_accuracy", result.evaluation
    )
    return result.predictions


def suggest_singular_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a singular form for each plural table name."""
    warehouse = Warehouse(spark, folder)
    issues = issues_for_codes(warehouse.catalog(), [rules.PLURAL_TABLE])
    suggestions = with_suggestions(
        issues, irregular_plurals=warehouse.irregular_plurals()
    )
    return suggestions.select("line_no", *TABLE_KEY, "rule", *_SUGGESTION_COLUMNS)


def suggest_shorter_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest an abbreviation for each table or column name that exceeds the length limit."""
    issues = issues_for_codes(
        Warehouse(spark, folder).catalog(),
        [rules.LONG_TABLE_NAME, rules.LONG_COLUMN_NAME],
    )
    return with_suggestions(issues).select(
        *COLUMN_IDENTITY, "rule", *_SUGGESTION_COLUMNS
    )


def suggest_constraint_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a compliant name for each key constraint that violates the naming convention."""
    issues = issues_for_codes(Warehouse(spark, folder).catalog(), CONSTRAINT_RENAMES)
    return with_suggestions(issues).select(
        *COLUMN_IDENTITY, "rule", "constraint_name", *_SUGGESTION_COLUMNS
    )


def column_comment_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build one compact LLM request for each undocumented column."""
    undocumented_columns = comments.undocumented_columns(
        with_references(Warehouse(spark, folder).catalog())
    )
    requests = comments.distinct_requests(undocumented_columns)
    return requests.select(
        "line_no", "schema_name", "context.*", "issues", "request_key", "prompt"
    )


def table_comment_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build one compact LLM request for each undocumented table."""
    undocumented_tables = comments.undocumented_tables(
        with_references(Warehouse(spark, folder).catalog())
    )
    return comments.distinct_requests(undocumented_tables).select(
        "line_no", "schema_name", "context.*", "request_key", "prompt"
    )


def suggest_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a comment for each undocumented object from stored LLM responses, or report why none is available."""
    warehouse = Warehouse(spark, folder)
    issues = issues_for_codes(warehouse.catalog(), comments.COMMENT_RULES)
    suggestions = comments.suggest_comments(issues, warehouse.table("comment_replies"))
    return suggestions.select(*COLUMN_IDENTITY, "rule", "comment_fix.*")


def generate_comments(
    spark: SparkSession, folder: str, generator: Generator | None = None
) -> DataFrame:
    """Generate a one-sentence Portuguese comment and its DDL for each undocumented table and column.

    Uses ``generator`` if provided, otherwise the LLM service configured by the session's ``spark.crivo.chat.*``
    settings. If neither is set, no comments are generated and every row has the source LLM_DISABLED.
    """
    catalog = Warehouse(spark, folder).catalog()
    generator = generator or ChatModel.from_session(spark)
    replies = (
        CommentGeneration(new_scratch_path(spark, "replies"), generator)(catalog)
        if generator
        else None
    )
    return _build_comment_statements(catalog, replies)


def draft_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Draft a template-based comment for each undocumented table and column, for deployments without an LLM."""
    catalog = Warehouse(spark, folder).catalog()
    return _build_comment_statements(catalog, drafts.draft_comments(catalog))


def issues_with_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every design issue with its suggested fix and the suggestion's source and confidence."""
    warehouse = Warehouse(spark, folder)
    issues = design_issues(warehouse.catalog()).drop("description", "token")
    replies = warehouse.table("comment_replies")
    return with_suggestions(
        issues, irregular_plurals=warehouse.irregular_plurals(), replies=replies
    )


def remediation_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """Generate Oracle DDL for the suggested renames and comments."""
    return ddl_statements(issues_with_suggestions(spark, folder)).select(
        "line_no", "schema_name", "rule", "ddl"
    )


def remediation_script(spark: SparkSession, folder: str) -> DataFrame:
    """Return the DDL statements that can run together unmodified, with their execution order."""
    return renames.build_safe_script(
        Warehouse(spark, folder).catalog(), issues_with_suggestions(spark, folder)
    )


def rename_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find suggested renames that would cause name collisions, contradict each other or exceed the length limit."""
    warehouse = Warehouse(spark, folder)
    return renames.rename_conflicts(warehouse.catalog(), warehouse.irregular_plurals())


def indicators_after_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the effect of the suggested renames on each schema's indicators."""
    warehouse = Warehouse(spark, folder)
    return renames.indicators_after_renames(
        warehouse.catalog(), warehouse.irregular_plurals()
    )


def _build_comment_statements(
    catalog: DataFrame, replies: DataFrame | None
) -> DataFrame:
    suggestions = with_ddl(
        with_suggestions(
            issues_for_codes(catalog, comments.COMMENT_RULES), replies=replies
        )
    )
    return suggestions.select(
        *COLUMN_IDENTITY,
        "rule",
        *_SUGGESTION_COLUMNS,
        "suggested_source",
        "detail",
        "ddl"
    )
