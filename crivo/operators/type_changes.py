"""Check whether a column's existing values are compatible with the data type its name implies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.choices import first_match
from crivo.functions.text import is_full_match, nullify_placeholders
from crivo.operators.catalog import COLUMN_IDENTITY
from crivo.operators.issues import issues_for_codes
from crivo.operators.rules import TYPE_CONVENTION, prefix_type_rules
from crivo.runtime.frames import with_projection_barrier, union_in_batches
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import lookup_join
from crivo.settings import DEFAULT_SETTINGS, RuleSettings
from crivo.sources.samples import CELL_KEY, Sample, SampleSource

_TEST_KEY = (*CELL_KEY, "expected", "token")

_DATE_AND_TIME = r"(?:(?!0000)\d{4}-\d\d-\d\d|\d\d/\d\d/(?!0000)\d{4})(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def type_change_blockers(
    catalog: DataFrame, source: SampleSource, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each column type or length issue, count the values in ``source`` incompatible with the expected type.

    ``verdict`` is UNKNOWN if there are no values, BLOCKED if any value is incompatible, and READY otherwise.
    """
    keys = {
        "scope": source.scope(),
        "table_key": F.upper("table_name"),
        "column_key": F.upper("column_name"),
    }
    issues_df = materialize(
        issues_for_codes(catalog, [TYPE_CONVENTION], settings).withColumns(keys)
    )
    samples = source.read(issues_df.select(*_TEST_KEY).distinct())
    blocker_counts_df = union_in_batches(
        _blockers(sample, settings) for sample in samples
    )
    verdict = F.expr(
        "CASE WHEN evaluated_rows = 0 THEN 'UNKNOWN' ELSE if(blocking_rows > 0, 'BLOCKED', 'READY') END"
    )
    joined_df = lookup_join(issues_df, blocker_counts_df, _TEST_KEY).fillna(
        0, ["evaluated_rows", "blocking_rows"]
    )
    return joined_df.select(
        *COLUMN_IDENTITY,
        "expected",
        "evaluated_rows",
        "blocking_rows",
        "first_blocker",
        verdict.alias("verdict")
    )


def _blockers(sample: Sample, settings: RuleSettings) -> DataFrame:
    cells_df = lookup_join(
        sample.cells_for(sample.checks), sample.checks, CELL_KEY, "inner"
    )
    values_df = cells_df.withColumn("value", nullify_placeholders("cell_text"))
    validated_df = with_projection_barrier(values_df, "value").withColumn(
        "blocks", ~_fits_expected_type(F.col("value"), settings)
    )
    return (
        validated_df.filter("value IS NOT NULL")
        .groupBy(*_TEST_KEY)
        .agg(
            F.count("*").alias("evaluated_rows"),
            F.count_if("blocks").alias("blocking_rows"),
            F.min_by("value", F.when(F.col("blocks"), F.col("position"))).alias(
                "first_blocker"
            ),
        )
    )


def _fits_expected_type(value: Column, settings: RuleSettings) -> Column:
    def is_within_length(max_length: int | None) -> Column:
        return F.lit(True) if max_length is None else F.length(value) <= max_length

    date, indicator, amount, quantity, code = (
        rule.expected for rule in prefix_type_rules(settings)
    )
    iso_date = F.regexp_replace(
        F.substring(value, 1, 10), r"(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1"
    )
    checks = {
        (date, ""): is_full_match(value, _DATE_AND_TIME)
        & F.try_to_date(iso_date).isNotNull(),
        (indicator, ""): is_within_length(
            max(settings.indicator_text_lengths, default=1)
        ),
        (amount, ""): is_full_match(value, r"[+-]?\d+(?:\.\d+)?"),
        (quantity, ""): is_full_match(value, r"[+-]?\d+(?:\.0+)?"),
        (code, ""): is_within_length(settings.max_code_length),
        **{
            (rule.requirement, rule.token): is_within_length(rule.longest)
            for rule in settings.length_conventions
        },
    }
    return first_match(
        ((F.col("expected") == expected) & (F.col("token") == token), is_valid)
        for (expected, token), is_valid in checks.items()
    )
