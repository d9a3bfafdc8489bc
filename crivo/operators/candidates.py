"""Selection of candidate columns for data quality checks, based only on column names and data types."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.errors import AuditInputError
from crivo.functions import data_types
from crivo.functions.choices import translate
from crivo.functions.data_types import has_data_type
from crivo.functions.formats import STANDARD_FORMATS, ValueFormat, infer_format_tag
from crivo.functions.names import has_token, token_string
from crivo.functions.numbers import percent
from crivo.functions.text import or_empty
from crivo.operators.catalog import COLUMN_IDENTITY
from crivo.operators.measures import CONSISTENCY, UNIQUENESS
from crivo.runtime.frames import isolate_codegen

FORMAT_METRIC = "Format Conformity"
REDUNDANCY_METRIC = "Redundancy detection"

# How a check is calculated: from data dictionary statistics, or by scanning the table.
FROM_STATISTICS = "METADATA_STATISTICS"
FROM_SCAN = "DATA_SCAN_REQUIRED"

# Name tokens for descriptive columns, where repeated values suggest duplicate records, and for technical columns.
DESCRIPTIVE_TOKENS = (
    "NOM",
    "NOME",
    "DSC",
    "DESC",
    "DESCR",
    "TXT",
    "TEXTO",
    "END",
    "ENDERECO",
    "LOGRADOURO",
    "BAIRRO",
    "CIDADE",
    "MUNICIPIO",
    "UF",
    "EMAIL",
    "IP",
    "FONE",
    "TELEFONE",
    "CEL",
    "CELULAR",
)
TECHNICAL_TOKENS = (
    "COD",
    "ID",
    "CPF",
    "CNPJ",
    "CEP",
    "DAT",
    "DATA",
    "DT",
    "NUM",
    "SEQ",
    "QTD",
    "TOT",
    "VLR",
    "SIT",
    "STA",
    "TIP",
    "PK",
    "FK",
    "UK",
)

STATISTICS = ("num_rows", "num_nulls", "num_distinct")


def annotate_catalog(
    catalog: DataFrame, formats: Sequence[ValueFormat] = STANDARD_FORMATS
) -> DataFrame:
    """Add the null percentage and candidate checks to each catalog row. Labels that do not apply are empty strings."""
    name_tokens = F.col("words")
    tag = F.col("semantic_tag")
    is_descriptive = (
        has_data_type(*data_types.TEXT, "XMLTYPE")
        & F.expr("NOT is_pk AND NOT is_unique")
        & has_token(name_tokens, DESCRIPTIVE_TOKENS)
        & ~has_token(name_tokens, TECHNICAL_TOKENS)
    )
    has_statistics = F.expr(
        "num_rows > 0 AND num_nulls IS NOT NULL AND num_distinct IS NOT NULL"
    )
    inferred_tag = F.when(
        has_data_type(*data_types.TEXT, *data_types.DATE),
        infer_format_tag(name_tokens, formats),
    )
    annotated = catalog.withColumn("words", token_string("column_name")).withColumns(
        {
            "semantic_tag": isolate_codegen(inferred_tag),
            "redundancy_method": F.when(
                is_descriptive,
                F.when(has_statistics, FROM_STATISTICS).otherwise(FROM_SCAN),
            ),
        }
    )
    return annotated.select(
        catalog["*"],
        percent("num_nulls", "num_rows").alias("null_percent"),
        tag.isNotNull().alias("format_candidate"),
        or_empty(tag).alias("semantic_tag"),
        or_empty(translate(tag, {spec.tag: spec.rule_type for spec in formats})).alias(
            "format_rule_type"
        ),
        or_empty(translate(tag, {spec.tag: spec.priority for spec in formats})).alias(
            "format_priority"
        ),
        or_empty(translate(tag, {spec.tag: spec.pattern for spec in formats})).alias(
            "expected_format"
        ),
        F.col("redundancy_method").isNotNull().alias("redundancy_candidate"),
        or_empty("redundancy_method").alias("redundancy_method"),
    )


def rule_candidates(
    annotated: DataFrame, metrics: Sequence[str] = (FORMAT_METRIC, REDUNDANCY_METRIC)
) -> DataFrame:
    """Explode an annotated catalog into candidate checks, with one row per column and metric."""
    checks = {
        FORMAT_METRIC: _check_struct(
            F.col("format_candidate"),
            metric=FORMAT_METRIC,
            dimension=CONSISTENCY,
            semantic_tag=F.col("semantic_tag"),
            rule_type=F.col("format_rule_type"),
            expected_format=F.col("expected_format"),
            priority=F.col("format_priority"),
            description=F.concat(
                F.lit("The column's name announces values in the format "),
                "semantic_tag",
            ),
            calculation_method=FROM_SCAN,
        ),
        REDUNDANCY_METRIC: _check_struct(
            F.col("redundancy_candidate"),
            metric=REDUNDANCY_METRIC,
            dimension=UNIQUENESS,
            semantic_tag="",
            rule_type="duplicate_ratio",
            expected_format="",
            priority="medium",
            description="Descriptive text outside any key, where repeats may be duplicated records",
            calculation_method=F.col("redundancy_method"),
        ),
    }
    exploded_checks = F.inline(F.array(*[checks[metric] for metric in metrics]))
    candidates = annotated.select(
        *COLUMN_IDENTITY, "owner", "data_type", exploded_checks, *STATISTICS
    )
    return candidates.filter(F.col("metric").isNotNull())


def _check_struct(is_candidate: Column, **fields: Column | str) -> Column:
    return F.when(
        is_candidate,
        F.struct(*[F.lit(value).alias(name) for name, value in fields.items()]),
    )


@dataclass(frozen=True)
class SampleQuery:
    """The query that fetches a table's sample. ``template`` may use ``{owner}``, ``{table}`` and ``{limit}``."""

    limit: int = 1000
    dialect: str = "oracle"
    template: str | None = None

    def __post_init__(self):
        unknown = {name for _, name, _, _ in Formatter().parse(self.pattern)} - {
            "owner",
            "table",
            "limit",
            None,
        }
        if unknown:
            raise AuditInputError(
                f"Unknown placeholders in the query template: {sorted(unknown)}"
            )

    @property
    def pattern(self) -> str:
        limit_clause = (
            "FETCH FIRST {limit} ROWS ONLY"
            if self.dialect.strip().lower() == "oracle"
            else "LIMIT {limit}"
        )
        return self.template or "SELECT * FROM {owner}.{table} " + limit_clause

    def text(self, owner: str, table: str) -> str:
        return self.pattern.format(owner=owner, table=table, limit=self.limit)

    def column(self, owner: Column, table: Column) -> Column:
        values = {"owner": owner, "table": table, "limit": str(self.limit), None: ""}
        parts = Formatter().parse(self.pattern)
        return F.concat(
            *[
                F.lit(part)
                for literal, name, _, _ in parts
                for part in (literal, values[name])
            ]
        )


def database_owner() -> Column:
    """Return the database account that owns a catalog row's table, falling back to the uppercased schema name."""
    return F.when(F.col("owner") != "", F.col("owner")).otherwise(
        F.upper("schema_name")
    )


def scan_targets(
    candidates: DataFrame, query: SampleQuery = SampleQuery()
) -> DataFrame:
    """Return the tables that require a scan, with the columns needed from each. All other checks use statistics."""
    targets = (
        candidates.filter(F.col("calculation_method") == FROM_SCAN)
        .groupBy(
            database_owner().alias("owner"), F.upper("table_name").alias("table_name")
        )
        .agg(
            F.sort_array(F.collect_set(F.upper("column_name"))).alias("scan_columns"),
            F.count("*").alias("checks"),
        )
    )
    return targets.withColumn(
        "sample_query", query.column(F.col("owner"), F.col("table_name"))
    )
