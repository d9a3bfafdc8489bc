"""Schema design queries for the tax office: convention violations, measures and scores."""

from pyspark.sql import DataFrame, SparkSession

from crivo.operators import changes, issues, measures, rules, scorecards
from crivo.operators.catalog import COLUMN_IDENTITY, TABLE_KEY
from crivo.operators.issues import column_issues, design_issues, table_issues
from crivo.queries.tax_office import SITE_RULES, SITE_SETTINGS
from crivo.settings import DEFAULT_SETTINGS
from crivo.sources.warehouse import Warehouse


def table_name_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose names are plural or too long."""
    violations = table_issues(
        Warehouse(spark, folder).catalog(), rules.table_name_rules()
    )
    return violations.select(
        "line_no", *TABLE_KEY, "rule", "observed", "expected", "data_type"
    )


def column_name_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns whose names lack a standard prefix or are too long."""
    violations = column_issues(
        Warehouse(spark, folder).catalog(), rules.column_name_rules()
    )
    return violations.select(
        *COLUMN_IDENTITY, "rule", "observed", "expected", "data_type"
    )


def missing_comment_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns and tables with missing comments."""
    catalog = Warehouse(spark, folder).catalog()
    column_violations = column_issues(catalog, [rules.column_comment_rule()])
    table_violations = table_issues(catalog, [rules.table_comment_rule()])
    return column_violations.unionByName(table_violations).select(
        *COLUMN_IDENTITY, "rule", "data_type"
    )


def constraint_name_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find key constraints that violate the naming convention."""
    violations = column_issues(
        Warehouse(spark, folder).catalog(), rules.constraint_name_rules()
    )
    return violations.select(*COLUMN_IDENTITY, "rule", "constraint_name", "data_type")


def key_coverage_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables with no primary key or no keys at all."""
    violations = table_issues(
        Warehouse(spark, folder).catalog(), rules.key_coverage_rules()
    )
    return violations.select("line_no", *TABLE_KEY, "rule")


def unprotected_identifier_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that are named like identifiers but have no key constraint."""
    violations = column_issues(
        Warehouse(spark, folder).catalog(), [rules.identifier_rule()]
    )
    return violations.select(*COLUMN_IDENTITY, "rule", "data_type")


def prefix_type_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns whose declared type does not match their name prefix."""
    violations = column_issues(
        Warehouse(spark, folder).catalog(), rules.prefix_type_rules()
    )
    return violations.select(
        *COLUMN_IDENTITY, "rule", "observed", "expected", "data_type"
    )


def named_length_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find tax ID, postal code, state, email and license plate columns with the wrong type or length."""
    violations = column_issues(
        Warehouse(spark, folder).catalog(), rules.named_length_rules()
    )
    return violations.select(
        *COLUMN_IDENTITY, "rule", "token", "observed", "expected", "data_type"
    )


def negative_statistic_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns whose declared scale or distinct count is negative."""
    violations = column_issues(
        Warehouse(spark, folder).catalog(), rules.statistic_rules()
    )
    return violations.select(*COLUMN_IDENTITY, "rule", "data_type")


def custom_rule_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that violate the tax office's custom rules."""
    violations = column_issues(Warehouse(spark, folder).catalog(), SITE_RULES)
    return violations.select(*COLUMN_IDENTITY, "rule", "description", "data_type")


def metadata_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the issues from all 15 design rules in a single DataFrame."""
    return design_issues(Warehouse(spark, folder).catalog()).drop(
        "description", "token"
    )


def issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count issues and affected tables per schema and rule."""
    return issues.issue_counts(design_issues(Warehouse(spark, folder).catalog())).drop(
        "description"
    )


def issue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the issues fixed or introduced since the full export."""
    warehouse = Warehouse(spark, folder)
    return changes.issue_changes(
        warehouse.catalog(), changes.cast_updates(warehouse.table("dictionary_updates"))
    )


def settings_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare issue counts under the tax office's rule settings and the defaults."""
    variants = {"default_issues": DEFAULT_SETTINGS, "site_issues": SITE_SETTINGS}
    return measures.compare_settings(Warehouse(spark, folder).catalog(), variants)


def table_volume_and_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's size and null rate, based on the dictionary statistics."""
    return measures.table_volumes(Warehouse(spark, folder).catalog())


def volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the audited tables, columns and data rows, per schema and overall."""
    return measures.volume_rollup(Warehouse(spark, folder).catalog())


def metadata_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 16 structure, volume and compliance measures for each schema."""
    return measures.measures(
        measures.schema_totals(Warehouse(spark, folder).catalog())
    ).drop("description")


def table_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Build the design report's measures section: schema measures, then per-table row counts and null percentages."""
    catalog = Warehouse(spark, folder).catalog()
    section = measures.measures_with_tables(
        measures.schema_totals(catalog), measures.table_volumes(catalog)
    )
    return section.select(*TABLE_KEY, "measure", "category", "value")


def metadata_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Score each schema on the 14 indicators for naming, documentation, keys, types and nulls."""
    return measures.indicators(
        measures.schema_totals(Warehouse(spark, folder).catalog())
    ).drop("description", "value")


def worst_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten tables in each schema that most need design fixes."""
    return scorecards.worst_tables(Warehouse(spark, folder).catalog())
