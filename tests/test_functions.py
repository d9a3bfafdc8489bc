"""Tests comparing column expressions with pure Python equivalents. Tax IDs and contact details are synthetic."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from crivo.functions import documents, formats
from crivo.functions.numbers import format_decimals, truthy, whole_number
from crivo.functions.text import WHITESPACE, ellipsize, fingerprint, strip
from crivo.operators.conformity import (
    ColumnCheck,
    validate_columns,
    validate_by_tag,
    with_check_digits,
)
from crivo.runtime.frames import local_frame


def evaluate(spark, column_fn, values, data_type="string"):
    df = local_frame(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_strip_matches_python_strip(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(WHITESPACE + "a!~é😀\x00\x7f\u200b" * 4, k=n % 6))
        for n in range(3000)
    ]
    assert evaluate(spark, strip, [*texts, None]) == [*map(str.strip, texts), None]


def test_numbers_are_truncated_exactly(spark):
    numbers = [
        "7",
        "-0.9",
        "+12.",
        ".5e1",
        "1.2E+03",
        "\xa04\n",
        "0." + "9" * 40,
        str(2**63 - 1),
        f"{-(2**63)}.9",
    ]
    assert evaluate(spark, whole_number, numbers) == [
        int(Decimal(text)) for text in numbers
    ]
    invalid = [
        None,
        "",
        "-",
        "1.234.567",
        "1,5",
        "1e",
        "1e12.5",
        "NaN",
        "Infinity",
        "0x1",
        "1d",
        "١",
        str(2**63),
        "1e999",
    ]
    assert evaluate(spark, whole_number, invalid) == [None] * len(invalid)


def test_extreme_exponents_and_long_mantissas_truncate_exactly(spark):
    fractions = [
        "1e-999999999",
        "1e-100000000",
        "0.99999999999999999999e0",
        "0e2147483647",
        "-9" + "9" * 40 + "e-41",
    ]
    assert evaluate(spark, whole_number, fractions) == [0] * len(fractions) and not any(
        evaluate(spark, truthy, fractions)
    )
    long_mantissas = [
        "9" * 60 + "e-42",
        "0." + "0" * 50 + "129e52",
        "-9.2233720368547758089999999999999999999999e18",
    ]
    assert evaluate(spark, whole_number, long_mantissas) == [10**18 - 1, 12, -(2**63)]
    overflows = [
        "1e999999999",
        "1e2147483647",
        "1e" + "9" * 30,
        "9.223372036854775808e18",
    ]
    assert evaluate(spark, whole_number, overflows) == [None] * len(overflows) and all(
        evaluate(spark, truthy, overflows)
    )


def test_truthy_parses_boolean_flags(spark):
    assert all(
        evaluate(
            spark, truthy, ["y", " SIM\t", "Verdadeiro", "on", "1.0", "-2", "1e30"]
        )
    )
    assert not any(
        evaluate(
            spark, truthy, [None, "", "N", "NÃO", "talvez", "0.9", "YES!", "1d", "Y\nN"]
        )
    )


@pytest.mark.parametrize("places", [2, 6])
def test_format_decimals_matches_python_formatting(spark, places):
    denominators = (8, 40, 160, 800, 4000, 20_000, 400_000, 2_000_000)
    ratios = [
        numerator / denominator
        for denominator in denominators
        for numerator in range(-60, 300)
    ]
    values = (
        ratios
        + [ratio * 100 for ratio in ratios]
        + [(1 - ratio) * 100 for ratio in ratios]
        + [123456789.125]
    )
    formatted = evaluate(
        spark, lambda value: format_decimals(value, places), values, "double"
    )
    assert formatted == [f"{value:.{places}f}" for value in values]


def test_ellipsize_truncates_to_max_length(spark):
    texts = [None, "12345678", "123456789", "123 \xa06789", "😀" * 9]
    expected = [None, "12345678", "12345...", "123...", "😀" * 5 + "..."]
    assert evaluate(spark, lambda text: ellipsize(text, 8), texts) == expected


def test_fingerprints_are_distinct_and_at_most_32_bytes(spark):
    texts = ["", "a" * 31, "a" * 32, "a" * 9000, "a" * 9000 + "b"]
    fingerprints = [bytes(value) for value in evaluate(spark, fingerprint, texts)]
    assert len(set(fingerprints)) == len(texts) and max(map(len, fingerprints)) == 32


@pytest.mark.parametrize(
    ("spec", "valid", "invalid"),
    [
        (
            formats.CPF,
            ["52998224725", "111.444.777-35", "01234567890", "cpf 52998224725"],
            [
                "52998224726",
                "52998224735",
                "11111111111",
                "1234567890",
                "52998224725.0",
                "-",
            ],
        ),
        (
            formats.CNPJ,
            [
                "11.222.333/0001-81",
                "12.ABC.345/01DE-35",
                "12abc34501de35",
                "AAAAAAAAAAAA45",
            ],
            [
                "11222333000182",
                "00000000000000",
                "12ABC34501DE3X",
                "cnpj 11222333000181",
            ],
        ),
        (formats.NUMERIC_CNPJ, ["cnpj 11222333000181"], ["12.ABC.345/01DE-35"]),
        (
            formats.EMAIL,
            [" a.b+c@mail.example.org\n"],
            ["ana@example", "joão@example.com", "x\na@example.com"],
        ),
        (formats.CEP, ["01310100", "01310-100"], ["1310100", "01.310-100", "٠١٣١٠١٠٠"]),
        (
            formats.LANDLINE,
            ["8530001234", "(85)3000-1234"],
            ["(85) 3000-1234", "30001234"],
        ),
        (formats.MOBILE, ["85990001234", "(85)99000-1234"], ["+5585990001234"]),
        (
            formats.DATE,
            ["2024-01-31", "31/01/2024", "2024-99-99"],
            ["2024-1-31", "2024-01-31 10:00:00", "N/A"],
        ),
    ],
    ids=lambda value: getattr(value, "tag", ""),
)
def test_format_validation(spark, spec, valid, invalid):
    null_values = [None, " ", "NULL", "nan\t", "None"]
    df = local_frame(
        spark, [(value,) for value in valid + invalid + null_values], "text string"
    )
    results = [
        row.verdicts[0]
        for row in validate_columns(df, [ColumnCheck("text", spec)]).collect()
    ]
    assert results == [True] * len(valid) + [False] * len(invalid) + [None] * len(
        null_values
    )


def test_typed_values_are_validated_as_strings(spark):
    df = spark.sql(
        """SELECT DATE'2024-01-31' a, TIMESTAMP_NTZ'2024-01-31 00:00:00' b, TIMESTAMP'2024-01-31 00:00:00' `c.d`,
        TIMESTAMP_NTZ'2024-01-31 00:00:00.000001' e, 52998224725D f, 52998224725L g"""
    )
    checks = [
        ColumnCheck(name, formats.CPF if name in "fg" else formats.DATE)
        for name in df.columns
    ]
    assert validate_columns(df, checks).first().verdicts == [
        True,
        True,
        True,
        False,
        True,
        True,
    ]


def test_per_row_pattern_applies_except_to_tax_ids(spark):
    rows = [
        ("ab", "X", "a|ab"),
        ("abc", "X", "a|ab"),
        ("1", "CEP", r"\d"),
        ("1", "CPF", r"\d"),
    ]
    df = local_frame(spark, rows, "value string, semantic_tag string, pattern string")
    validated_df = validate_by_tag(df, own_pattern=F.col("pattern"))
    assert [row.valid for row in validated_df.collect()] == [True, False, True, False]


@pytest.mark.parametrize(
    "document", [documents.CPF, documents.CNPJ], ids=lambda document: document.kind
)
def test_check_digits_match_reference_for_random_bases(spark, document):
    def append_check_digit(text):
        from_right = enumerate(reversed(text))
        remainder = (
            sum(
                (ord(c) - 48) * (2 + (n % 8 if document.kind == "CNPJ" else n))
                for n, c in from_right
            )
            % 11
        )
        return text + str(0 if remainder < 2 else 11 - remainder)

    rng = Random(2)
    alphabet = "0123456789" + "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * document.allows_letters
    bases = [
        "".join(rng.choices(alphabet, k=document.base_length)) for _ in range(2000)
    ]
    full_ids = [append_check_digit(append_check_digit(base)) for base in bases]
    df = local_frame(
        spark,
        [(text,) for text in [*bases, *full_ids, "", bases[0] + "1"]],
        "id string",
    )
    results = [
        (row.check_digits, row.digits_match)
        for row in with_check_digits(df, "id", document).collect()
    ]
    assert (
        results
        == [(text[-2:], match) for match in (None, True) for text in full_ids]
        + [(None, None)] * 2
    )
