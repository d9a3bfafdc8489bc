"""Brazilian tax IDs: the personal CPF and the company CNPJ, each a base followed by two check digits.

Validation has three steps, each referencing the previous result many times: ``clean``, ``pack`` and ``check_digits``.
Compute each in its own column, as ``crivo.operators.conformity.validate_columns`` does, so it is evaluated only once.
"""

from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character's value is its ASCII offset from "0". Only the value modulo 11 matters, which fits in one hex digit.
_LETTERS_AS_HEX = "".join(
    f"{(ord(letter) - ord('0')) % 11:X}" for letter in ascii_uppercase
)


@dataclass(frozen=True)
class TaxIdType:
    """A tax ID type and its validation rules.

    ``weights`` apply to the second check digit, which covers the base and the first check digit. The first
    check digit uses ``weights[1:]``.
    """

    kind: str
    weights: tuple[int, ...]
    allows_letters: bool = False

    @property
    def base_length(self) -> int:
        return len(self.weights) - 1

    @property
    def length(self) -> int:
        return self.base_length + 2

    def clean(self, text: Column | str) -> Column:
        """Remove formatting and any other characters not allowed in the ID."""
        if self.allows_letters:
            return F.upper(F.regexp_replace(text, r"\P{Alnum}+", ""))
        return F.regexp_replace(text, r"\D+", "")

    def pack(self, cleaned_col: str) -> Column:
        """Pack the base into an integer with four bits per character, which is far cheaper to index than a string."""
        base = F.substring(cleaned_col, 1, self.base_length)
        hex_base = (
            F.translate(base, ascii_uppercase, _LETTERS_AS_HEX)
            if self.allows_letters
            else base
        )
        has_base = F.octet_length(cleaned_col).isin(self.base_length, self.length)
        return F.coalesce(
            F.when(has_base, F.conv(hex_base, 16, 10).cast("bigint")), F.lit(0)
        )

    def check_digits(self, packed_col: str) -> Column:
        """Compute the two check digits of a packed base as an integer from 0 to 99."""

        def weighted_sum(weights: tuple[int, ...]) -> Column:
            terms = enumerate(reversed(weights))
            return F.expr(
                " + ".join(
                    f"(shiftright({packed_col}, {4 * i}) & 15) * {weight}"
                    for i, weight in terms
                )
            )

        first_digit = _check_digit(weighted_sum(self.weights[1:]))
        return first_digit * 10 + _check_digit(
            weighted_sum(self.weights[:-1]) + first_digit * self.weights[-1]
        )

    def is_valid(self, cleaned_col: str, packed_col: str) -> Column:
        """Check whether an ID has the correct length and check digits and is not a single repeated digit."""
        is_well_formed = F.col(cleaned_col).rlike(
            rf"\A(?!(\d)\1*\z).{{{self.base_length}}}\d\d\z"
        )
        actual_digits = F.substring(cleaned_col, -2, 2).try_cast("int")
        return F.when(
            is_well_formed, actual_digits == self.check_digits(packed_col)
        ).otherwise(False)


# Modulo-11 weights published by the Brazilian Federal Revenue Service for each ID type.
CPF = TaxIdType("CPF", (11, 10, 9, 8, 7, 6, 5, 4, 3, 2))
CNPJ = TaxIdType("CNPJ", (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2), allows_letters=True)
NUMERIC_CNPJ = TaxIdType("CNPJ", CNPJ.weights)


def _check_digit(weighted_sum: Column) -> Column:
    """Compute the modulo-11 check digit of a weighted sum, mapping 10 to 0."""
    return F.pmod(-weighted_sum, 11) % 10
