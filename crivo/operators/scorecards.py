"""Audit summaries and scorecards for prioritizing data quality work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.functions.numbers import narrow_to_long, percent, percent_valid, widen_count
from crivo.operators.catalog import TABLE_KEY
from crivo.operators.checks import AVAILABLE, NOT_AVAILABLE, UNIQUENESS_METRIC
from crivo.operators.context import table_roles
from crivo.operators.issues import design_issues, rule_codes
from crivo.operators.references import foreign_key_links, with_references
from crivo.runtime.skew import top_n_per_group
from crivo.settings import DEFAULT_SETTINGS, RuleSettings
from crivo.sources.samples import SampleSource

SUMMARY_COUNTS = (
    "input_tables",
    "input_columns",
    "metadata_issue_rows",
    "format_columns",
    "redundancy_columns",
    "candidate_columns",
    "sample_tables",
    "metric_rows",
    "data_issue_rows",
)


def audit_summary(
    schemas_df: DataFrame,
    annotated_df: DataFrame,
    issues_df: DataFrame,
    metrics_df: DataFrame,
    samples: SampleSource,
) -> DataFrame:
    """Return the input and output counts of both audits (``SUMMARY_COUNTS``) for each schema in ``schemas_df``."""
    # Also use the schema name as an owner: a fully excluded schema has no catalog rows but may still have samples.
    default_owners_df = schemas_df.select(
        "schema_name", F.upper("schema_name").alias("owner")
    )
    owners_df = annotated_df.select("schema_name", "owner").unionByName(
        default_owners_df
    )
    sample_counts_df = (
        samples.inventory(schemas_df.sparkSession).groupBy("scope").count()
    )
    aggregations = [
        (
            annotated_df,
            "count(DISTINCT table_name) input_tables",
            "count(*) input_columns",
            "count_if(format_candidate) format_columns",
            "count_if(redundancy_candidate) redundancy_columns",
            "count_if(format_candidate OR redundancy_candidate) candidate_columns",
        ),
        (issues_df, "count(*) metadata_issue_rows"),
        (metrics_df, "count(*) metric_rows", "count_if(issue != '') data_issue_rows"),
        (
            owners_df.select("schema_name", samples.scope().alias("scope"))
            .distinct()
            .join(sample_counts_df, "scope"),
            "sum(count) sample_tables",
        ),
    ]
    summary_df = schemas_df
    for df, *agg_exprs in aggregations:
        summary_df = summary_df.join(
            df.groupBy("schema_name").agg(*map(F.expr, agg_exprs)),
            "schema_name",
            "left",
        )
    return summary_df.select("schema_name", *SUMMARY_COUNTS).fillna(0)


def schema_scorecard(indicators_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return the mean design score and the pooled content check results per schema and quality dimension.

    Row counts that overflow 64 bits become null, but the score is still computed from their exact values.
    """
    keys = ["schema_name", "dimension"]
    is_unavailable = F.col("status") == NOT_AVAILABLE
    design_df = indicators_df.groupBy(*keys).agg(F.avg("score").alias("design_score"))
    content_df = (
        metrics_df.filter(F.col("metric") != UNIQUENESS_METRIC)
        .groupBy(*keys)
        .agg(
            F.count_if(~is_unavailable).alias("checks"),
            F.count_if(is_unavailable).alias("unavailable_checks"),
            F.sum(widen_count("evaluated_rows")).alias("evaluated_rows"),
            F.sum(widen_count("invalid_rows")).alias("invalid_rows"),
        )
    )
    content_score = F.when(
        F.col("evaluated_rows") != 0, percent_valid("invalid_rows", "evaluated_rows")
    )
    scored_df = (
        design_df.join(content_df, keys, "left")
        .fillna(0)
        .withColumn("content_score", content_score)
    )
    return scored_df.withColumns(
        {name: narrow_to_long(name) for name in ("evaluated_rows", "invalid_rows")}
    )


def sample_coverage(availability_df: DataFrame) -> DataFrame:
    """Return each schema's share of planned checks with sample data, which shows how representative its scores are."""
    status = F.col("availability")
    table_name = F.upper("table_name")
    table_counts_df = availability_df.groupBy("schema_name", table_name).agg(
        F.every(status == "MISSING_SAMPLE").alias("missing"),
        F.count("*").alias("checks"),
        F.count_if(status == "MISSING_COLUMN").alias("checks_without_column"),
        F.count_if(status == "NO_VALUES").alias("checks_without_values"),
        F.count_if(status == AVAILABLE).alias("available_checks"),
    )
    schema_counts_df = table_counts_df.groupBy("schema_name").agg(
        F.count("*").alias("target_tables"),
        F.count_if("missing").alias("missing_tables"),
        *[
            F.sum(name).alias(name)
            for name in table_counts_df.columns
            if "checks" in name
        ],
    )
    return schema_counts_df.withColumn(
        "coverage", percent("available_checks", "checks")
    )


def worst_tables(
    catalog: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, limit: int = 10
) -> DataFrame:
    """Return each schema's top tables by design issue count, then row count, with the number of referencing tables."""
    issues_df = design_issues(catalog, settings)
    counts_df = issues_df.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("issues"), rule_codes().alias("rules")
    )
    order_by = [F.desc("issues"), F.desc("row_count"), "table_name"]
    top_df = top_n_per_group(
        counts_df.join(table_roles(catalog), list(TABLE_KEY)),
        ["schema_name"],
        order_by,
        limit,
    )

    keys = ["schema_name", "referenced_table"]
    inbound_df = (
        foreign_key_links(with_references(catalog))
        .groupBy(*keys)
        .agg(F.count("*").alias("referring_tables"))
    )
    ranked_df = top_df.withColumn("referenced_table", F.upper("table_name")).join(
        inbound_df, keys, "left"
    )
    return ranked_df.fillna(0, ["referring_tables"]).select(
        "schema_name",
        "pos",
        "table_name",
        "issues",
        "rules",
        "row_count",
        "table_role",
        "referring_tables",
    )
