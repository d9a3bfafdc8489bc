"""The queries restated in DuckDB's SQL, as plainly as possible and with no regard for scale. Tests compare the two.

Each file holds one SELECT, and may read any other file by its name as if it were a table. A comment of the form
``-- Reads catalog from kept_catalog.`` makes that file and all it builds on read the one name as the other.
"""

import re
from collections.abc import Collection
from importlib.resources import files

from crivo.functions.text import WHITESPACE

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SOURCE_OVERRIDE = re.compile(r"^-- Reads (\w+) from (\w+)\.$", re.MULTILINE)


def has_sql_version(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def build_query_sql(name: str, given: Collection[str] = ()) -> str:
    """The self-contained SQL of a query. Names in ``given`` are left for the caller to provide as tables."""
    return with_dependencies(f"SELECT * FROM {name}", given)


def with_dependencies(select: str, given: Collection[str] = ()) -> str:
    """``select``, preceded by every file that it reads as a common table expression."""
    steps: dict[str, str] = {}
    redirected: dict[str, str] = {}

    def include(text: str) -> None:
        for name, source in _SOURCE_OVERRIDE.findall(text):
            redirected.setdefault(name, f"SELECT * FROM {source}")
        for name in _TABLE_NAME.findall(text):
            if (
                name not in steps
                and name not in given
                and (name in redirected or has_sql_version(name))
            ):
                body = redirected.get(name) or (
                    files(__name__) / f"{name}.sql"
                ).read_text(encoding="utf-8")
                include(body)
                steps[name] = body

    include(select)
    prelude = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in steps.items()
    )
    white_space = " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    return f"WITH {prelude}\n{select}".replace(":white_space", f"({white_space})")
