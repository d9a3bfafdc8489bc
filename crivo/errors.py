"""Exceptions for invalid audit input."""

from collections.abc import Sequence


def summarize_error(error: Exception) -> str:
    """Return a one-line error summary. For JVM errors, use the line after the Py4J header."""
    lines = [line for line in str(error).splitlines() if line.strip()] or [""]
    is_jvm_error = (
        lines[0].startswith("An error occurred while calling") and len(lines) > 1
    )
    return (
        lines[1].lstrip(": ") if is_jvm_error else f"{type(error).__name__}: {lines[0]}"
    )


class AuditInputError(ValueError):
    """Raised when a job's input or configuration is invalid."""


class MissingColumnsError(AuditInputError):
    """Raised when a data dictionary is missing columns required by the rules."""

    def __init__(self, columns: Sequence[str]):
        self.columns = tuple(columns)
        super().__init__(f"The dictionary lacks required columns: {', '.join(columns)}")


class NoValidOwnerError(AuditInputError):
    """Raised when a unified data dictionary cannot be split into schemas because no row has a valid owner."""

    def __init__(self):
        super().__init__(
            "No dictionary line has a valid owner, so there is no schema to audit"
        )
