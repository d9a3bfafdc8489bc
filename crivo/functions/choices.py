"""Column expressions for small map lookups and CASE WHEN chains."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def translate(key: Column | str, mapping: Mapping[str, Any]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.try_element_at(
        F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry]), key
    )


def or_empty_array(items: Column | str) -> Column:
    return F.coalesce(items, F.array())
