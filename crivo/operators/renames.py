"""Dry-run the suggested renames before they are applied to the database."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.choices import translate
from crivo.functions.text import is_full_match
from crivo.operators import rules
from crivo.operators.catalog import TABLE_KEY
from crivo.operators.comments import COMMENT_RULES
from crivo.operators.constraints import parse_constraints
from crivo.operators.issues import issues_for_codes
from crivo.operators.measures import indicators, schema_totals
from crivo.operators.suggestions import (
    COLUMN_RENAMES,
    CONSTRAINT_RENAMES,
    TABLE_RENAMES,
    IrregularPlurals,
    prefixed_column_name,
    shorten_name,
    singular_table_name,
    ddl_statements,
    with_singular_word,
    with_suggestions,
)
from crivo.runtime.frames import with_projection_barrier
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import fits_broadcast, lookup_join
from crivo.settings import DEFAULT_SETTINGS, RuleSettings

# Names must be unique within a namespace: the table for columns, and the schema for tables and for constraints.
_NAMESPACE = ("schema_name", "kind", "scope_table")
_RENAME = (*_NAMESPACE, "old_name", "new_name")

_PLAIN_NAME = "[A-Z][A-Z0-9_$#]*"


def rename_conflicts(
    catalog: DataFrame,
    irregular_plurals: IrregularPlurals,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the distinct suggested renames that would fail or conflict with each other.

    ``name_taken``: the new name already exists. ``shared_target``: multiple objects would get the same new name.
    ``rival_target``: the object has multiple suggested names. ``too_long``: the new name exceeds the length limit.
    """
    issues = issues_for_codes(
        catalog, (*TABLE_RENAMES, *COLUMN_RENAMES, *CONSTRAINT_RENAMES), settings
    )
    return _conflicts(
        catalog,
        _with_subject(with_suggestions(issues, settings, irregular_plurals)),
        settings,
    )


def build_safe_script(
    catalog: DataFrame,
    suggestions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return a subset of the DDL statements for ``suggestions`` that can run unmodified in ``step`` order.

    Each object gets at most one comment and one rename, using the highest-confidence suggestion with no collision.
    Comments run first and table renames last, so no statement references a stale name. Identifiers that need quoting
    or could allow SQL injection are left for manual review.
    """
    statements = materialize(_with_subject(ddl_statements(suggestions)))
    invalid_renames = _conflicts(catalog, statements, settings).filter(
        "name_taken OR shared_target OR too_long"
    )
    is_comment = F.col("rule").isin(*COMMENT_RULES)
    object_name = (
        F.when(F.col("kind") == "column", F.col("column_name"))
        .when(F.col("kind") == "constraint", F.col("constraint_name"))
        .otherwise(F.col("table_name"))
    )
    identifiers = F.array(
        "owner", "table_name", object_name, F.coalesce("new_name", "owner")
    )
    is_valid = F.forall(
        identifiers, lambda name: is_full_match(name, _PLAIN_NAME)
    ) & ~F.equal_null("old_name", "new_name")

    step = F.when(is_comment, 1).otherwise(
        translate("kind", {"constraint": 2, "column": 3, "table": 4})
    )
    statement = F.struct("line_no", "table_name", "rule", "ddl")
    return (
        lookup_join(statements.filter(is_valid), invalid_renames, _RENAME, "left_anti")
        .groupBy(*_NAMESPACE, "old_name", step.alias("step"))
        .agg(
            F.min_by(
                statement, F.struct(-F.col("confidence"), "line_no", "rule")
            ).alias("statement")
        )
        .select("schema_name", "step", "statement.*")
    )


def apply_renames(
    catalog: DataFrame,
    irregular_plurals: IrregularPlurals,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply the first suggested name to each table and column in the catalog. ``former_name`` disambiguates tables."""

    def resolve_name(
        name_col: str, name_rules: list[rules.Rule], suggestions: Mapping[str, Column]
    ) -> Column:
        enabled_rules = [
            rule for rule in name_rules if rule.code not in settings.disabled_rules
        ]
        candidates = [
            F.when(rule.broken, F.nullif(suggestions[rule.code], F.lit("")))
            for rule in enabled_rules
        ]
        return F.coalesce(*candidates, name_col)

    table_suggestions = {
        rules.PLURAL_TABLE: singular_table_name(),
        rules.LONG_TABLE_NAME: shorten_name(
            "table_name", settings.max_table_name_length
        ),
    }
    column_suggestions = {
        rules.COLUMN_PREFIX: prefixed_column_name(),
        rules.LONG_COLUMN_NAME: shorten_name(
            "column_name", settings.max_column_name_length
        ),
    }
    name_exprs = {
        "former_name": F.col("table_name"),
        "table_name": resolve_name(
            "table_name", rules.table_name_rules(settings), table_suggestions
        ),
        "column_name": resolve_name(
            "column_name", rules.column_name_rules(settings), column_suggestions
        ),
    }
    return (
        with_singular_word(catalog, irregular_plurals)
        .withColumns(name_exprs)
        .drop("singular_word")
    )


def indicators_after_renames(
    catalog: DataFrame,
    irregular_plurals: IrregularPlurals,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare each schema's indicators before and after ``apply_renames``."""
    before = indicators(schema_totals(catalog, settings))
    renamed_catalog = apply_renames(catalog, irregular_plurals, settings)
    after = indicators(
        schema_totals(renamed_catalog, settings, table_key=(*TABLE_KEY, "former_name"))
    )
    join_key = ["schema_name", "indicator"]
    after_cols = [
        F.col(name).alias(f"{name}_after")
        for name in ("numerator", "denominator", "score")
    ]
    return before.select(*join_key, F.col("score").alias("score_before")).join(
        after.select(*join_key, *after_cols), join_key
    )


def _with_subject(suggestions: DataFrame) -> DataFrame:
    """Add the namespace, ``old_name`` and ``new_name`` (null for comments) of the object each suggestion targets."""
    rule = F.col("rule")
    target_object = (
        F.when(
            rule.isin(*TABLE_RENAMES, rules.TABLE_COMMENT),
            _named_object("table", F.col("table_name")),
        )
        .when(
            rule.isin(*CONSTRAINT_RENAMES),
            _named_object("constraint", F.col("constraint_name")),
        )
        .otherwise(_named_object("column", F.col("column_name")))
    )
    new_name = F.when(~rule.isin(*COMMENT_RULES), F.col("suggested_value"))
    enriched = with_projection_barrier(
        suggestions.withColumns({"subject": target_object, "new_name": new_name}),
        "subject",
        "new_name",
    )
    return (
        enriched.select("*", "subject.*")
        .drop("subject")
        .withColumnRenamed("name", "old_name")
    )


def _conflicts(
    catalog: DataFrame, suggestions: DataFrame, settings: RuleSettings
) -> DataFrame:
    renames = materialize(
        suggestions.filter("new_name NOT IN ('', old_name)").select(*_RENAME).distinct()
    )
    objects = F.concat(
        F.array(
            _named_object("table", F.col("table_name")),
            _named_object("column", F.col("column_name")),
        ),
        F.transform(
            parse_constraints(F.coalesce("constraints", F.lit(""))),
            lambda constraint: _named_object(
                "constraint", constraint["constraint_name"]
            ),
        ),
    )
    existing_names = catalog.select(
        "schema_name", F.inline(objects), F.lit("existing").alias("use")
    )
    name_usages = renames.unpivot(
        list(_NAMESPACE), ["old_name", "new_name"], "use", "name"
    ).unionByName(existing_names)
    existing_count, old_name_count, new_name_count = (
        F.count_if(F.col("use") == usage)
        for usage in ("existing", "old_name", "new_name")
    )
    conflicting_names = materialize(
        name_usages.groupBy(*_NAMESPACE, "name")
        .agg(
            ((existing_count > 0) & (new_name_count > 0)).alias("name_taken"),
            (new_name_count > 1).alias("shared_target"),
            (old_name_count > 1).alias("rival_target"),
        )
        .filter("name_taken OR shared_target OR rival_target")
    )

    can_broadcast = fits_broadcast(conflicting_names)
    for name_col, flags in (
        ("new_name", ["name_taken", "shared_target"]),
        ("old_name", ["rival_target"]),
    ):
        flag_lookup = conflicting_names.select(
            *_NAMESPACE, F.col("name").alias(name_col), *flags
        )
        renames = lookup_join(
            renames, flag_lookup, [*_NAMESPACE, name_col], small=can_broadcast
        ).fillna(False, flags)
    max_length = F.when(
        F.col("kind") == "column", settings.max_column_name_length
    ).otherwise(settings.max_table_name_length)
    flags = ("name_taken", "shared_target", "rival_target", "too_long")
    flagged_renames = renames.withColumn(
        "too_long", F.length("new_name") > max_length
    ).filter(" OR ".join(flags))
    return flagged_renames.select(*_RENAME, *flags)


def _named_object(object_type: str, name: Column) -> Column:
    scope = F.upper("table_name") if object_type == "column" else F.lit("")
    return F.struct(
        F.lit(object_type).alias("kind"),
        scope.alias("scope_table"),
        F.upper(name).alias("name"),
    )
