"""Semantic types inferred from column names, and the expected value format for each."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from crivo.functions import documents
from crivo.functions.choices import first_match
from crivo.functions.documents import TaxIdType
from crivo.functions.names import has_token


@dataclass(frozen=True)
class ValueFormat:
    """A format rule: values must fully match ``pattern`` if the column name contains one of ``name_tokens``.

    If ``document`` is set, values are validated by check digits instead, and the pattern is informational only.
    """

    tag: str
    name_tokens: tuple[str, ...]
    pattern: str
    rule_type: str = "regex"
    priority: str = "high"
    document: TaxIdType | None = None


# Standard formats. A column is assigned the first format that matches its name.
_PHONE_PATTERN = r"^\d{10,11}$|^\(\d{2}\)\d{4,5}-\d{4}$"
EMAIL = ValueFormat(
    "EMAIL", ("EMAIL", "E_MAIL"), r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
)
CPF = ValueFormat(
    "CPF",
    ("CPF",),
    r"^\d{11}$|^\d{3}\.\d{3}\.\d{3}-\d{2}$",
    "document_validator",
    document=documents.CPF,
)
CNPJ = ValueFormat(
    "CNPJ",
    ("CNPJ",),
    r"^[A-Za-z0-9]{12}\d{2}$|^\d{14}$",
    "document_validator",
    document=documents.CNPJ,
)
CEP = ValueFormat("CEP", ("CEP",), r"^\d{8}$|^\d{5}-\d{3}$", "numeric_string")
LANDLINE = ValueFormat(
    "TELEFONE", ("TEL", "TELEFONE", "FONE"), _PHONE_PATTERN, "numeric_string"
)
MOBILE = ValueFormat("CELULAR", ("CEL", "CELULAR"), _PHONE_PATTERN, "numeric_string")
DATE = ValueFormat(
    "DAT",
    ("DAT", "DATA", "DT"),
    r"^\d{4}-\d{2}-\d{2}$|^\d{2}/\d{2}/\d{4}$",
    "date_string",
    "medium",
)
STANDARD_FORMATS = (EMAIL, CPF, CNPJ, CEP, LANDLINE, MOBILE, DATE)

# Digits-only company IDs, as parsed by systems that predate the alphanumeric CNPJ.
NUMERIC_CNPJ = ValueFormat(
    "NUMERIC_CNPJ",
    ("CNPJ",),
    r"^\d{14}$",
    "document_validator",
    document=documents.NUMERIC_CNPJ,
)


def infer_format_tag(
    token_str: Column, formats: Sequence[ValueFormat] = STANDARD_FORMATS
) -> Column:
    """Return the tag of the first format that matches a name's ``token_string``, or null if none does."""
    return first_match(
        (has_token(token_str, spec.name_tokens), spec.tag) for spec in formats
    ).cast("string")
