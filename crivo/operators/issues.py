"""Design issues: one row per rule violated by a catalog row or a table.

All column rules are evaluated in a single pass without a shuffle, and all table rules in a single aggregation.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.text import or_empty
from crivo.operators.catalog import TABLE_KEY
from crivo.operators.facts import column_facts, table_facts
from crivo.operators.rules import PLURAL_TABLE, Rule, column_rules, table_rules
from crivo.settings import DEFAULT_SETTINGS, RuleSettings

_SUBJECT = ("line_no", "schema_name", "owner", "table_name", "column_name")
_FINDING = ("rule", "description", "token", "constraint_name", "observed", "expected")


def design_issues(
    catalog: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Return the issues for all standard rules. Columns that do not apply to an issue are empty strings, never null.

    Extra columns in ``table_key`` distinguish versions of the same table and are included in the output.
    """
    column_level_issues = column_issues(catalog, column_rules(settings), table_key)
    return column_level_issues.unionByName(
        table_issues(catalog, table_rules(settings), table_key)
    )


def issues_for_codes(
    catalog: DataFrame,
    codes: Collection[str],
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the issues for only the standard rules with the given codes."""
    selected_column_rules, selected_table_rules = (
        [rule for rule in rules if rule.code in codes]
        for rules in (column_rules(settings), table_rules(settings))
    )
    return column_issues(catalog, selected_column_rules).unionByName(
        table_issues(catalog, selected_table_rules)
    )


def column_issues(
    catalog: DataFrame, rules: Sequence[Rule], table_key: Sequence[str] = TABLE_KEY
) -> DataFrame:
    """Apply standard or custom rules to every catalog row."""
    return _apply_rules(column_facts(catalog), rules, table_key)


def table_issues(
    catalog: DataFrame, rules: Sequence[Rule], table_key: Sequence[str] = TABLE_KEY
) -> DataFrame:
    """Apply rules to every row of ``table_facts``. Issues use the table's first line and an empty column name."""
    tables = table_facts(catalog, table_key).withColumnRenamed(
        "first_data_type", "data_type"
    )
    issues = _apply_rules(tables.withColumn("column_name", F.lit("")), rules, table_key)
    return issues.withColumn(
        "data_type",
        F.when(F.col("rule") == PLURAL_TABLE, F.col("data_type")).otherwise(""),
    )


def issue_counts(issues: DataFrame) -> DataFrame:
    """Count issues and affected tables per schema and rule."""
    return issues.groupBy("schema_name", "rule").agg(
        F.min("description").alias("description"),
        F.count("*").alias("issues"),
        F.count_distinct("table_name").alias("affected_tables"),
    )


def rule_codes() -> Column:
    """Aggregate a group of issues into an array of distinct rule codes, sorted ascending."""
    return F.sort_array(F.collect_set("rule"))


def _apply_rules(
    df: DataFrame, rules: Sequence[Rule], table_key: Sequence[str]
) -> DataFrame:
    id_columns = [*_SUBJECT, *(name for name in table_key if name not in _SUBJECT)]
    findings = F.array(*[F.when(rule.broken, _finding(rule)) for rule in rules])
    typed_findings = findings.cast(
        "array<struct<" + ", ".join(f"{name} string" for name in _FINDING) + ">>"
    )
    # inline_outer stops Spark from adding a "not empty" filter that would evaluate every rule twice.
    exploded = df.withColumn("findings", typed_findings).select(
        *id_columns, F.inline_outer("findings"), "data_type"
    )
    return exploded.filter(F.isnotnull("rule") if rules else F.lit(False))


def _finding(rule: Rule) -> Column:
    def to_string(value: Column | None) -> Column:
        return F.lit("") if value is None else or_empty(value.cast("string"))

    labels = map(F.lit, (rule.code, rule.description, rule.token))
    return F.struct(
        *labels,
        to_string(rule.constraint_name),
        to_string(rule.observed),
        F.lit(rule.expected),
    )
