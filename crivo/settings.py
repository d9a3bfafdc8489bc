"""Naming and data type conventions enforced by the design rules."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import MISSING, dataclass, fields
from typing import Any

from crivo.errors import AuditInputError


@dataclass(frozen=True)
class LengthConvention:
    """Length constraint for text columns whose name contains ``token``.

    The length must be one of ``lengths`` if set, otherwise at most ``max_length``. If neither is set, any text type
    is accepted. ``expected`` is a custom description of the rule, used in reported issues.
    """

    token: str
    lengths: tuple[int, ...] = ()
    max_length: int | None = None
    expected: str | None = None

    @property
    def longest(self) -> int | None:
        return max(self.lengths, default=self.max_length)

    @property
    def requirement(self) -> str:
        if self.expected is not None:
            return self.expected
        if self.lengths:
            return "CHAR/VARCHAR2 length " + " or ".join(map(str, self.lengths))
        return (
            "text" if self.max_length is None else f"text up to {self.max_length} chars"
        )


@dataclass(frozen=True)
class RuleSettings:
    """Site-specific conventions. The defaults target Portuguese names in an Oracle database."""

    max_table_name_length: int = 30
    max_column_name_length: int = 30

    # Exact table names allowed to end in S, mostly tax acronyms.
    plural_exceptions: tuple[str, ...] = (
        "DAS",
        "INS",
        "SUBS",
        "ICMS",
        "FIS",
        "BUS",
        "CBS",
        "IBS",
        "PIS",
        "COFINS",
        "ISS",
        "HORAS_EXTRAS",
        "DIAS",
    )

    # Every column name must start with one of these.
    column_prefixes: tuple[str, ...] = (
        "COD_",
        "DAT_",
        "DSC_",
        "NOM_",
        "NUM_",
        "QTD_",
        "SEQ_",
        "SIT_",
        "STA_",
        "TXT_",
        "TIP_",
        "TOT_",
        "VLR_",
        "BIN_",
        "HOR_",
        "XML_",
    )

    # Key constraint naming. The pattern is case-insensitive and anchored at the start of the name.
    primary_key_prefix: str = "PK_"
    foreign_key_prefix: str = "FK_"
    unique_key_pattern: str = r".*_UK\d*$"
    unique_key_template: str = "{}_UK"

    # Name tokens that mark a column as an identifier, which should have a key constraint.
    identifier_tokens: tuple[str, ...] = (
        "ID",
        "COD",
        "CPF",
        "CNPJ",
        "CEP",
        "EMAIL",
        "PLACA",
        "RENAVAM",
        "CHASSI",
        "MATRICULA",
        "PROTOCOLO",
    )
    # Regexes that replace identifier_tokens. They are searched case-insensitively in a name's tokens joined by "_".
    identifier_patterns: tuple[str, ...] | None = None

    # Prefixes that imply a data type category, and the lengths and scales allowed for each category.
    date_prefixes: tuple[str, ...] = ("DAT_",)
    indicator_prefixes: tuple[str, ...] = ("FLG_", "IND_")
    value_prefixes: tuple[str, ...] = ("VLR_",)
    quantity_prefixes: tuple[str, ...] = ("QTD_",)
    code_prefixes: tuple[str, ...] = ("COD_",)
    indicator_text_lengths: tuple[int, ...] = (1,)
    indicator_numeric_lengths: tuple[int, ...] = (1,)
    indicator_numeric_scales: tuple[int, ...] = (0,)
    quantity_scales: tuple[int, ...] = (0,)
    max_code_length: int = 64

    # Expected lengths of well-known fields, with or without formatting characters.
    length_conventions: tuple[LengthConvention, ...] = (
        LengthConvention("CPF", (11, 14)),
        LengthConvention("CNPJ", (14, 18)),
        LengthConvention("CEP", (8, 9)),
        LengthConvention("UF", (2,)),
        LengthConvention("EMAIL", max_length=254),
        LengthConvention("PLACA", (7, 8)),
    )

    # Codes of the rules to skip.
    disabled_rules: tuple[str, ...] = ()

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> RuleSettings:
        """Build settings from parsed JSON. Omitted settings keep their defaults; unknown ones raise an error."""
        kwargs = _parse_kwargs(cls, config, "the rule settings")
        if "length_conventions" in kwargs:
            entries = kwargs["length_conventions"]
            if not isinstance(entries, tuple):
                raise AuditInputError(
                    "The setting length_conventions must be a list of JSON objects"
                )
            conventions = (
                _parse_kwargs(LengthConvention, entry, "a length rule")
                for entry in entries
            )
            kwargs["length_conventions"] = tuple(
                LengthConvention(**entry) for entry in conventions
            )
        return cls(**kwargs)


def normalize_settings(
    config: Any, allowed_keys: Collection[str], label: str
) -> dict[str, Any]:
    """Normalize a JSON object's keys (trim, lowercase, replace "-" with "_") and reject unknown keys."""
    if not isinstance(config, Mapping):
        raise AuditInputError(
            f"Expected a JSON object for {label}, but found {config!r}"
        )
    settings = {
        name.strip().lower().replace("-", "_"): value for name, value in config.items()
    }
    if unknown := sorted(set(settings) - set(allowed_keys)):
        raise AuditInputError(f"Unknown entries in {label}: {', '.join(unknown)}")
    return settings


def _parse_kwargs(cls: type, config: Any, label: str) -> dict[str, Any]:
    settings = normalize_settings(config, [field.name for field in fields(cls)], label)
    if missing := [
        field.name
        for field in fields(cls)
        if field.default is MISSING and field.name not in settings
    ]:
        raise AuditInputError(f"Missing entries in {label}: {', '.join(missing)}")
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }


DEFAULT_SETTINGS = RuleSettings()
