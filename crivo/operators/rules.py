"""Schema design rules that check tables and columns against the configured conventions.

A rule is a predicate on ``column_facts`` or ``table_facts``. ``crivo.operators.issues`` turns violations into issue
rows, and ``crivo.operators.measures`` counts them.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from crivo.functions import data_types
from crivo.functions.data_types import has_data_type
from crivo.functions.names import has_token, has_token_prefix
from crivo.functions.text import build_alternation, starts_with_any
from crivo.operators.catalog import KEY_FLAGS
from crivo.operators.facts import comment_missing
from crivo.settings import DEFAULT_SETTINGS, LengthConvention, RuleSettings

# Rule codes used in reports.
COLUMN_COMMENT = "MQME008"
PRIMARY_KEY_NAME = "MQME009"
FOREIGN_KEY_NAME = "MQME010"
UNIQUE_KEY_NAME = "MQME011"
PLURAL_TABLE = "MQME012"
LONG_TABLE_NAME = "MQME013"
COLUMN_PREFIX = "MQME014"
LONG_COLUMN_NAME = "MQME015"
NEGATIVE_SCALE = "MQME020"
NEGATIVE_DISTINCT = "MQME021"
TABLE_COMMENT = "MQME027"
NO_PRIMARY_KEY = "MQRL011"
NO_KEY = "MQRL012"
UNPROTECTED_IDENTIFIER = "MQRL013"
TYPE_CONVENTION = "MQRL014"


@dataclass(frozen=True, eq=False)
class Rule:
    """A design rule that a row violates when ``condition`` is true. A null result is not a violation.

    ``condition`` is a Column or a SQL expression. ``scope`` filters the rows the rule applies to, which indicators
    use as their denominator. The other fields populate the issue columns of the same name.
    """

    code: str
    description: str
    condition: Column | str
    scope: Column | None = None
    observed: Column | None = None
    expected: str = ""
    token: str = ""
    constraint_name: Column | None = None

    @property
    def broken(self) -> Column:
        condition = (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )
        return condition if self.scope is None else self.scope & condition


def table_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return all enabled table-level rules."""
    return _enabled_rules(
        [*table_name_rules(settings), table_comment_rule(), *key_coverage_rules()],
        settings,
    )


def column_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return all enabled column-level rules."""
    rules = [
        *column_name_rules(settings),
        column_comment_rule(),
        *constraint_name_rules(settings),
        identifier_rule(settings),
        *prefix_type_rules(settings),
        *named_length_rules(settings),
        *statistic_rules(),
    ]
    return _enabled_rules(rules, settings)


def table_name_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return rules requiring table names to be singular and within the length limit."""
    table_name = F.upper("table_name")
    is_plural = table_name.endswith("S") & ~table_name.isin(
        [word.upper() for word in settings.plural_exceptions]
    )
    return [
        Rule(PLURAL_TABLE, "The table's name is a plural", is_plural),
        _name_length_rule(
            LONG_TABLE_NAME, "table", "table_name", settings.max_table_name_length
        ),
    ]


def table_comment_rule() -> Rule:
    """Return the rule requiring a table comment on each table's first catalog row."""
    return Rule(TABLE_COMMENT, "The table has no comment", "undocumented")


def key_coverage_rules() -> list[Rule]:
    """Return rules that flag tables with no primary key, and tables with neither a primary nor a unique key."""
    return [
        Rule(NO_PRIMARY_KEY, "The table has no primary key", "pk_columns = 0"),
        Rule(
            NO_KEY,
            "The table has no primary or unique key",
            "pk_columns = 0 AND unique_columns = 0",
        ),
    ]


def has_standard_prefix(settings: RuleSettings = DEFAULT_SETTINGS) -> Column:
    return starts_with_any(
        F.upper("column_name"), (prefix.upper() for prefix in settings.column_prefixes)
    )


def column_name_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return rules requiring column names to have a standard prefix and be within the length limit."""
    return [
        Rule(
            COLUMN_PREFIX,
            "The column's name lacks a standard prefix",
            ~has_standard_prefix(settings),
        ),
        _name_length_rule(
            LONG_COLUMN_NAME, "column", "column_name", settings.max_column_name_length
        ),
    ]


def column_comment_rule() -> Rule:
    return Rule(
        COLUMN_COMMENT, "The column has no comment", comment_missing("col_comments")
    )


def constraint_name_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return the naming rules for primary, foreign and unique key constraints."""
    return [
        _constraint_name_rule(
            PRIMARY_KEY_NAME,
            "primary",
            "is_pk",
            build_alternation([settings.primary_key_prefix]),
        ),
        _constraint_name_rule(
            FOREIGN_KEY_NAME,
            "foreign",
            "is_fk",
            build_alternation([settings.foreign_key_prefix]),
        ),
        _constraint_name_rule(
            UNIQUE_KEY_NAME, "unique", "is_unique", settings.unique_key_pattern
        ),
    ]


def identifier_rule(settings: RuleSettings = DEFAULT_SETTINGS) -> Rule:
    """Return the rule requiring columns named like identifiers to be part of a key."""
    if settings.identifier_patterns is None:
        is_identifier = has_token(F.col("words"), settings.identifier_tokens)
    else:
        name = F.btrim("words", F.lit("_"))
        matches = (
            name.rlike(f"(?i){pattern}") for pattern in settings.identifier_patterns
        )
        is_identifier = reduce(or_, matches, F.lit(False))
    return Rule(
        UNPROTECTED_IDENTIFIER,
        "The column is named like an identifier but belongs to no key",
        "NOT (is_pk OR is_fk OR is_unique)",
        scope=is_identifier,
    )


def prefix_type_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return rules requiring a column's data type to match its prefix. A null length passes; a null scale fails."""
    words = F.col("words")
    length = F.col("data_length")
    scale = F.col("data_scale")
    type_name = F.upper("data_type")
    is_text = _is_text()
    is_numeric = has_data_type(*data_types.NUMERIC)

    is_text_flag = is_text & _is_allowed(
        length, settings.indicator_text_lengths, unknown=True
    )
    is_numeric_flag = (
        is_numeric
        & _is_allowed(length, settings.indicator_numeric_lengths, unknown=True)
        & _is_allowed(scale, settings.indicator_numeric_scales, unknown=False)
    )
    flag_types = (
        f"CHAR/VARCHAR2({_format_choices(settings.indicator_text_lengths)}) or "
        f"NUMBER({_format_choices(settings.indicator_numeric_lengths)},{_format_choices(settings.indicator_numeric_scales)})"
    )
    return [
        Rule(
            TYPE_CONVENTION,
            f"The prefix {_format_choices(settings.date_prefixes)} promises a date or a timestamp",
            ~has_data_type(*data_types.DATE),
            scope=has_token_prefix(words, settings.date_prefixes),
            observed=type_name,
            expected="DATE/TIMESTAMP",
        ),
        Rule(
            TYPE_CONVENTION,
            f"The prefix {_format_choices(settings.indicator_prefixes)} promises a short flag",
            ~(is_text_flag | is_numeric_flag),
            scope=has_token_prefix(words, settings.indicator_prefixes),
            observed=F.coalesce(
                F.concat(type_name, F.lit("("), length, F.lit(")")), type_name
            ),
            expected=flag_types,
        ),
        Rule(
            TYPE_CONVENTION,
            f"The prefix {_format_choices(settings.value_prefixes)} promises a number",
            ~is_numeric,
            scope=has_token_prefix(words, settings.value_prefixes),
            observed=type_name,
            expected="numeric",
        ),
        Rule(
            TYPE_CONVENTION,
            f"The prefix {_format_choices(settings.quantity_prefixes)} promises a whole number",
            ~(is_numeric & _is_allowed(scale, settings.quantity_scales, unknown=False)),
            scope=has_token_prefix(words, settings.quantity_prefixes),
            observed=scale,
            expected=f"numeric scale in {list(settings.quantity_scales)}",
        ),
        Rule(
            TYPE_CONVENTION,
            f"The prefix {_format_choices(settings.code_prefixes)} promises a short code",
            has_data_type(*data_types.LARGE_TEXT)
            | (is_text & (length > settings.max_code_length)),
            scope=has_token_prefix(words, settings.code_prefixes),
            observed=length,
            expected=f"<= {settings.max_code_length} chars",
        ),
    ]


def named_length_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return rules requiring tax IDs, postal codes, etc. to be text of the expected length. A null length passes."""
    words = F.col("words")
    length = F.col("data_length")
    is_text = _is_text()

    def has_valid_length(convention: LengthConvention) -> Column:
        if convention.lengths:
            return length.isin(*convention.lengths)
        return length <= F.lit(convention.max_length)

    return [
        Rule(
            TYPE_CONVENTION,
            f"The column's type or size does not suit its token {convention.token}",
            ~is_text | ~has_valid_length(convention),
            scope=has_token(words, [convention.token]),
            observed=length,
            expected=convention.requirement,
            token=convention.token,
        )
        for convention in settings.length_conventions
    ]


def statistic_rules() -> list[Rule]:
    return [
        Rule(NEGATIVE_SCALE, "The declared scale is negative", "data_scale < 0"),
        Rule(NEGATIVE_DISTINCT, "The distinct count is negative", "num_distinct < 0"),
    ]


def _enabled_rules(rules: list[Rule], settings: RuleSettings) -> list[Rule]:
    return [rule for rule in rules if rule.code not in settings.disabled_rules]


def _name_length_rule(code: str, object_type: str, name_col: str, limit: int) -> Rule:
    length = F.length(name_col)
    description = f"The {object_type}'s name has more than {limit} characters"
    return Rule(code, description, length > limit, observed=length, expected=str(limit))


def _constraint_name_rule(
    code: str, key_type: str, flag_col: str, name_pattern: str
) -> Rule:
    """Build a naming rule for a column's enabled constraints of this key type, falling back to all enabled ones."""
    enabled = F.col("enabled_constraints")
    matching = F.filter(
        enabled, lambda constraint: constraint["constraint_type"] == KEY_FLAGS[flag_col]
    )
    constraint_names = F.when(F.size(matching) > 0, matching).otherwise(enabled)[
        "constraint_name"
    ]
    return Rule(
        code,
        f"The name of the {key_type} key constraint breaks the convention",
        ~F.exists(
            constraint_names, lambda name: name.rlike(rf"(?iu)\A(?:{name_pattern})")
        ),
        scope=F.col(flag_col) & (F.size(enabled) > 0),
        constraint_name=F.get(constraint_names, 0),
    )


def _is_text() -> Column:
    return has_data_type(*data_types.TEXT, "RAW")


def _is_allowed(value: Column, allowed: tuple[int, ...], unknown: bool) -> Column:
    return F.when(value.isNull(), unknown).otherwise(value.isin(*allowed))


def _format_choices(values: Iterable[object]) -> str:
    return "/".join(map(str, values))
