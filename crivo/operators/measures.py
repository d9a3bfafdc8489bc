"""Count measures and percentage indicators that summarize the design quality of each schema."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.data_types import LENGTH_REQUIRED, has_data_type
from crivo.functions.numbers import (
    format_decimals,
    narrow_to_long,
    percent,
    percent_valid,
    widen_count,
)
from crivo.operators.catalog import TABLE_KEY
from crivo.operators.facts import column_facts, may_hold_nulls, table_facts
from crivo.operators.rules import (
    NO_KEY,
    TYPE_CONVENTION,
    UNPROTECTED_IDENTIFIER,
    Rule,
    column_rules,
    table_rules,
)
from crivo.runtime.skew import lookup_join
from crivo.settings import DEFAULT_SETTINGS, RuleSettings

COMPLETENESS = "Completeness"
CONSISTENCY = "Consistency"
UNIQUENESS = "Uniqueness"


class Measure(NamedTuple):
    code: str
    category: str
    description: str


class Indicator(NamedTuple):
    """The percentage of ``denominator`` not counted in ``numerator``. Both fields are measure or rule codes."""

    code: str
    description: str
    dimension: str
    numerator: str
    denominator: str


# Definitions of the measures and indicators in a design report, identified by code.
MEASURES = (
    Measure("MQME001", "RAW", "Tables"),
    Measure("MQME002", "RAW", "Columns"),
    Measure("MQME003", "RAW", "Primary key columns"),
    Measure("MQME004", "RAW", "Foreign key columns"),
    Measure("MQME005", "RAW", "Unique key columns"),
    Measure("MQME006", "DERIVED", "Columns whose type needs a length"),
    Measure("MQME007", "DERIVED", "Columns of type NUMBER"),
    Measure("MQME017", "RAW", "Rows in all tables"),
    Measure("MQME018", "RAW", "Cells in all tables"),
    Measure("MQME019", "RAW", "Null cells in nullable columns without a default"),
    Measure("MQME022", "DERIVED", "Tables without a primary or unique key"),
    Measure("MQME023", "DERIVED", "Identifier-like columns"),
    Measure("MQME024", "DERIVED", "Identifier-like columns that no key protects"),
    Measure("MQME025", "DERIVED", "Columns whose name implies a type or size"),
    Measure("MQME026", "DERIVED", "Columns whose type or size contradicts their name"),
    Measure("MQME027", "DERIVED", "Tables without a comment"),
)
INDICATORS = (
    Indicator(
        "MQID001", "Tables whose name is singular", CONSISTENCY, "MQME012", "MQME001"
    ),
    Indicator(
        "MQID002",
        "Tables whose name is within the length limit",
        CONSISTENCY,
        "MQME013",
        "MQME001",
    ),
    Indicator(
        "MQID003",
        "Columns that start with a standard prefix",
        CONSISTENCY,
        "MQME014",
        "MQME002",
    ),
    Indicator(
        "MQID004",
        "Columns whose name is within the length limit",
        CONSISTENCY,
        "MQME015",
        "MQME002",
    ),
    Indicator("MQID005", "Documented columns", COMPLETENESS, "MQME008", "MQME002"),
    Indicator(
        "MQID006",
        "Primary key columns with a well-named constraint",
        CONSISTENCY,
        "MQME009",
        "MQME003",
    ),
    Indicator(
        "MQID007",
        "Foreign key columns with a well-named constraint",
        CONSISTENCY,
        "MQME010",
        "MQME004",
    ),
    Indicator(
        "MQID008",
        "Unique key columns with a well-named constraint",
        CONSISTENCY,
        "MQME011",
        "MQME005",
    ),
    Indicator(
        "MQID009",
        "Columns whose distinct count is not negative",
        UNIQUENESS,
        "MQME021",
        "MQME002",
    ),
    Indicator("MQID010", "Cells that hold a value", COMPLETENESS, "MQME019", "MQME018"),
    Indicator(
        "MQID011",
        "Tables that have a primary or unique key",
        CONSISTENCY,
        "MQME022",
        "MQME001",
    ),
    Indicator(
        "MQID012",
        "Identifiers in a primary, foreign or unique key",
        CONSISTENCY,
        "MQME024",
        "MQME023",
    ),
    Indicator(
        "MQID013",
        "Columns whose type and size suit their name",
        CONSISTENCY,
        "MQME026",
        "MQME025",
    ),
    Indicator("MQID014", "Documented tables", COMPLETENESS, "MQME027", "MQME001"),
)


def schema_totals(
    catalog: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Return one row per schema, with a column for each measure and for each rule's issue count."""
    column_level_rules = column_rules(settings)
    table_level_rules = table_rules(settings)
    identifier_rules = [
        rule for rule in column_level_rules if rule.code == UNPROTECTED_IDENTIFIER
    ]
    type_rules = [rule for rule in column_level_rules if rule.code == TYPE_CONVENTION]
    column_aggs = {
        **_issue_counters(column_level_rules),
        "MQME002": F.count("*"),
        "MQME003": F.count_if("is_pk"),
        "MQME004": F.count_if("is_fk"),
        "MQME005": F.count_if("is_unique"),
        "MQME006": F.count_if(has_data_type(*LENGTH_REQUIRED)),
        "MQME007": F.count_if(has_data_type("NUMBER")),
        "MQME023": _count_any([rule.scope for rule in identifier_rules]),
        "MQME024": _count_any([rule.broken for rule in identifier_rules]),
        "MQME025": _count_any([rule.scope for rule in type_rules]),
        "MQME026": _count_any([rule.broken for rule in type_rules]),
    }
    table_aggs = {
        **{code: F.lit(0).cast("bigint") for code in settings.disabled_rules},
        **_issue_counters(table_level_rules),
        "MQME001": F.count("*"),
        "MQME017": F.sum(widen_count("table_rows")),
        "MQME018": F.sum("cells"),
        "MQME019": F.sum("null_cells"),
        "MQME022": _count_any(
            [rule.broken for rule in table_level_rules if rule.code == NO_KEY]
        ),
    }
    return _count_per_schema(catalog, column_aggs, table_aggs, table_key)


def measures(totals: DataFrame) -> DataFrame:
    """Unpivot the 16 measures from ``schema_totals`` into one row per schema and measure."""
    measure_structs = [
        F.struct(
            F.lit(measure.code).alias("measure"),
            F.lit(measure.category).alias("category"),
            F.lit(measure.description).alias("description"),
            narrow_to_long(measure.code).alias("value"),
        )
        for measure in MEASURES
    ]
    return totals.select("schema_name", F.inline(F.array(*measure_structs)))


def indicators(totals: DataFrame) -> DataFrame:
    """Compute the 14 indicators from ``schema_totals``, each with an exact ``score`` and a two-decimal ``value``.

    An indicator with a zero denominator scores 0; check ``denominator`` to distinguish this from a real failure.
    Counts that overflow 64 bits are returned as null, but the score is still computed from their exact values.
    """
    indicator_structs = [
        F.struct(
            F.lit(indicator.code).alias("indicator"),
            F.lit(indicator.dimension).alias("dimension"),
            F.lit(indicator.description).alias("description"),
            widen_count(indicator.numerator).alias("numerator"),
            widen_count(indicator.denominator).alias("denominator"),
        )
        for indicator in INDICATORS
    ]
    score = percent_valid("numerator", "denominator")
    unpivoted = totals.select("schema_name", F.inline(F.array(*indicator_structs)))
    scored = unpivoted.withColumns({"score": score, "value": format_decimals(score)})
    return scored.withColumns(
        {name: narrow_to_long(name) for name in ("numerator", "denominator")}
    )


def table_volumes(catalog: DataFrame) -> DataFrame:
    """Return each table's row, cell and null cell counts, based on the data dictionary statistics.

    ``null_percent`` is null for every table in a schema where no column may hold nulls, as the metric does not apply.
    Cell counts that overflow 64 bits are also null, but the percentage is still computed from their exact values.
    """
    nullable_schemas = (
        catalog.filter(may_hold_nulls())
        .select("schema_name", F.lit(True).alias("measurable"))
        .distinct()
    )
    return lookup_join(table_facts(catalog), nullable_schemas, ["schema_name"]).select(
        *TABLE_KEY,
        "table_rows",
        "column_count",
        narrow_to_long("cells").alias("cells"),
        narrow_to_long("null_cells").alias("null_cells"),
        F.when(F.col("measurable"), percent("null_cells", "cells")).alias(
            "null_percent"
        ),
    )


def measures_with_tables(totals: DataFrame, volumes: DataFrame) -> DataFrame:
    """Union the schema-level measures with each table's row count and null percentage.

    ``table_name`` is null for schema-level measures. ``value`` is a display string; ``number`` is the numeric value.
    """

    def build_table_measure(
        code: str, category: str, label: str, display_value: Column, numeric_col: str
    ) -> Column:
        return F.struct(
            F.lit(code).alias("measure"),
            F.lit(category).alias("category"),
            F.concat(F.lit(label), "table_name").alias("description"),
            display_value.alias("value"),
            F.col(numeric_col).cast("double").alias("number"),
        )

    measure_structs = F.array(
        build_table_measure(
            "MQME007",
            "RAW",
            "Rows of ",
            F.col("table_rows").cast("string"),
            "table_rows",
        ),
        build_table_measure(
            "MQME019",
            "DERIVED",
            "Share of null cells in ",
            format_decimals("null_percent"),
            "null_percent",
        ),
    )
    table_measures = volumes.select("*", F.inline(measure_structs)).filter(
        F.col("number").isNotNull()
    )
    count = F.col("value")
    schema_measures = measures(totals).withColumns(
        {"value": count.cast("string"), "number": count.cast("double")}
    )
    return schema_measures.unionByName(table_measures, allowMissingColumns=True)


def volume_rollup(catalog: DataFrame) -> DataFrame:
    """Count the audited tables, columns and data rows per schema, with a grand total labeled ``TOTAL``."""
    totals = (
        table_facts(catalog)
        .rollup("schema_name")
        .agg(
            F.count("*").alias("table_count"),
            F.sum("catalog_rows").alias("column_count"),
            F.sum(widen_count("table_rows")).try_cast("bigint").alias("row_count"),
        )
    )
    return totals.fillna({"schema_name": "TOTAL"})


def compare_settings(
    catalog: DataFrame, variants: Mapping[str, RuleSettings]
) -> DataFrame:
    """Count issues per schema and rule for all settings variants in a single pass, with a column named after each."""
    column_aggs, table_aggs, codes = {}, {}, set()
    for name, settings in variants.items():
        for aggs, rules in (
            (column_aggs, column_rules(settings)),
            (table_aggs, table_rules(settings)),
        ):
            aggs.update(
                {
                    f"{name}_{code}": count
                    for code, count in _issue_counters(rules).items()
                }
            )
            codes.update(rule.code for rule in rules)
    totals = _count_per_schema(catalog, column_aggs, table_aggs, TABLE_KEY)

    def get_issue_count(name: str, code: str) -> Column:
        return (
            F.lit(0).cast("bigint")
            if code in variants[name].disabled_rules
            else F.col(f"{name}_{code}")
        )

    rule_structs = [
        F.struct(
            F.lit(code).alias("rule"),
            *[get_issue_count(name, code).alias(name) for name in variants],
        )
        for code in sorted(codes)
    ]
    return totals.select("schema_name", F.inline(F.array(*rule_structs))).filter(
        F.greatest(F.lit(0), *variants) > 0
    )


def _count_per_schema(
    catalog: DataFrame,
    column_aggs: Mapping[str, Column],
    table_aggs: Mapping[str, Column],
    table_key: Sequence[str],
) -> DataFrame:
    def aggregate_by_schema(facts: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
        return facts.groupBy("schema_name").agg(
            *[expr.alias(name) for name, expr in aggs.items()]
        )

    column_totals = aggregate_by_schema(column_facts(catalog), column_aggs)
    return column_totals.join(
        aggregate_by_schema(table_facts(catalog, table_key), table_aggs), "schema_name"
    )


def _issue_counters(rules: Sequence[Rule]) -> dict[str, Column]:
    codes = dict.fromkeys(rule.code for rule in rules)
    return {
        code: reduce(
            add, (F.count_if(rule.broken) for rule in rules if rule.code == code)
        )
        for code in codes
    }


def _count_any(conditions: Sequence[Column]) -> Column:
    return F.count_if(reduce(or_, conditions, F.lit(False)))
