"""Full-table data quality checks on the tax office's stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.functions import documents, formats
from crivo.functions.formats import ValueFormat
from crivo.operators import reconcile, redundancy
from crivo.operators.candidates import FROM_SCAN, REDUNDANCY_METRIC
from crivo.operators.checks import score_counts
from crivo.operators.conformity import (
    ColumnCheck,
    measure_conformity,
    random_sample,
    with_check_digits,
)
from crivo.operators.duplicates import duplicate_groups
from crivo.operators.profiling import profile
from crivo.operators.row_checks import conformity_by
from crivo.plans.quarantine import quarantine_rows
from crivo.plans.redundancy_ledger import RedundancyLedger
from crivo.queries import tax_office
from crivo.queries.tax_office import (
    FORMAT_CHECKS,
    INVOICE_CHECKS,
    INVOICE_KEY,
    INVOICES,
    TAXPAYER_KEY,
    TAXPAYERS,
)
from crivo.runtime.frames import union_all
from crivo.runtime.scratch import new_scratch_path
from crivo.sources.warehouse import Warehouse

_COLUMN_KEY = ("table_name", "column_name")
_METRIC_COLUMNS = ("evaluated_rows", "valid_rows", "invalid_rows", "score")


def cpf_conformity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of personal tax IDs (CPF) with valid check digits."""
    return _check_format_conformity(spark, folder, formats.CPF).select(
        *_COLUMN_KEY, *_METRIC_COLUMNS
    )


def cnpj_conformity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of valid company tax IDs (CNPJ) and count those that pass numeric-only validation."""
    warehouse = Warehouse(spark, folder)
    metrics = union_all(
        _with_table_name(
            name,
            measure_conformity(
                warehouse.table(name),
                [check, ColumnCheck(check.column, formats.NUMERIC_CNPJ)],
            ),
        )
        for name, checks in FORMAT_CHECKS.items()
        for check in checks
        if check.format == formats.CNPJ
    )

    def get_format_metric(value_format: ValueFormat, metric_column: str) -> Column:
        return F.max(
            F.when(F.col("semantic_tag") == value_format.tag, F.col(metric_column))
        )

    return metrics.groupBy(*_COLUMN_KEY).agg(
        *[
            get_format_metric(formats.CNPJ, metric_column).alias(metric_column)
            for metric_column in _METRIC_COLUMNS
        ],
        get_format_metric(formats.NUMERIC_CNPJ, "valid_rows").alias(
            "numeric_valid_rows"
        ),
    )


def contact_conformity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of well-formed email addresses, postal codes, landline and mobile numbers."""
    metrics = _check_format_conformity(
        spark, folder, formats.EMAIL, formats.CEP, formats.LANDLINE, formats.MOBILE
    )
    return metrics.select(*_COLUMN_KEY, "semantic_tag", *_METRIC_COLUMNS)


def date_conformity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of string, date and timestamp values that match a date-only format."""
    return _check_format_conformity(spark, folder, formats.DATE).select(
        *_COLUMN_KEY, *_METRIC_COLUMNS
    )


def sampled_conformity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate conformity for all taxpayer and invoice format checks from a random sample of 1,000 rows per table."""
    estimates = union_all(
        _with_table_name(
            name, measure_conformity(random_sample(table), FORMAT_CHECKS[name])
        )
        for name, table in Warehouse(spark, folder).tables(TAXPAYERS, INVOICES).items()
    )
    return estimates.selectExpr(
        *_COLUMN_KEY,
        "table_rows AS sampled_rows",
        "evaluated_rows",
        "invalid_rows",
        "score",
    )


def document_check_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each taxpayer's normalized tax IDs and expected check digits, for completing or correcting the IDs."""
    taxpayers = Warehouse(spark, folder).table(TAXPAYERS)
    return union_all(
        with_check_digits(
            taxpayers.filter(F.isnotnull(column)), column, document
        ).select(
            TAXPAYER_KEY,
            F.lit(document.kind).alias("kind"),
            "cleaned",
            "check_digits",
            "digits_match",
        )
        for column, document in (
            ("num_cpf", documents.CPF),
            ("num_cnpj", documents.CNPJ),
        )
    )


def invalid_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split invoices into clean and quarantine tables, and return the quarantined rows with their failed columns."""
    invoices = Warehouse(spark, folder).table(INVOICES)
    split = quarantine_rows(
        invoices, INVOICE_KEY, INVOICE_CHECKS, new_scratch_path(spark, "invoices")
    )
    return split.quarantine.select(INVOICE_KEY, TAXPAYER_KEY, "failed_columns")


def conformity_by_issuer(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate invoice format violations by issuer."""
    warehouse = Warehouse(spark, folder)
    issuer_metrics = conformity_by(
        warehouse.table(INVOICES), TAXPAYER_KEY, INVOICE_KEY, INVOICE_CHECKS
    )
    return issuer_metrics.join(
        warehouse.table(TAXPAYERS), TAXPAYER_KEY, "left"
    ).selectExpr(
        TAXPAYER_KEY,
        "nom_contribuinte AS issuer_name",
        "checked_rows AS invoices",
        "failed_rows AS failed_invoices",
        "evaluated_values",
        "invalid_values",
        "score",
        "worst_column",
    )


def redundancy_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact duplication and uniqueness metrics for the descriptive columns."""
    counts = redundancy.duplicate_counts(_load_descriptive_columns(spark, folder))
    labels = {
        "metric": F.lit(REDUNDANCY_METRIC),
        "calculation_method": F.lit(FROM_SCAN),
    }
    return score_counts(counts.withColumns(labels)).select(
        *_COLUMN_KEY, "metric", *_METRIC_COLUMNS, "status"
    )


def redundancy_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact cumulative duplication metrics for the descriptive invoice columns by quarter of receipt.

    Each quarter is merged incrementally into a ledger of fingerprint counts, without reshuffling earlier quarters.
    """
    quarter = F.expr("concat_ws('-Q', year(dat_recepcao), quarter(dat_recepcao))")
    invoices = Warehouse(spark, folder).table(INVOICES)
    ledger = RedundancyLedger(
        spark,
        new_scratch_path(spark, "ledger"),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    quarters = sorted(name for (name,) in invoices.select(quarter).distinct().collect())
    for name in quarters or ["no invoices"]:
        ledger.add(
            name,
            {
                INVOICES: invoices.filter(quarter == name).select(
                    *tax_office.DESCRIPTIVE_COLUMNS[INVOICES]
                )
            },
        )
    history = ledger.history().filter(F.col("batch").isin(quarters))
    return history.select(
        F.col("batch").alias("quarter"), "column_name", "added_rows", *_METRIC_COLUMNS
    )


def rolling_redundancy(
    spark: SparkSession, folder: str, window_months: int = 3
) -> DataFrame:
    """Compute exact rolling-window duplication metrics for the descriptive invoice columns, for each month with data.

    Unlike a running total, this shows when duplication decreases. Each month's invoices are added to the ledger once
    and subtracted when older than ``window_months``, so the cost does not grow with the window size.
    """
    invoices = Warehouse(spark, folder).table(INVOICES)
    received_at = F.col("dat_recepcao")
    ledger = RedundancyLedger(
        spark,
        new_scratch_path(spark, "ledger"),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def get_invoice_batch(start: Column, end: Column) -> dict[str, DataFrame]:
        batch = invoices.filter((received_at >= start) & (received_at < end))
        return {INVOICES: batch.select(*tax_office.DESCRIPTIVE_COLUMNS[INVOICES])}

    month_starts = sorted(
        day
        for (day,) in invoices.select(F.trunc(received_at, "month"))
        .distinct()
        .collect()
        if day
    )
    months = {day.isoformat()[:7]: F.lit(day) for day in month_starts}
    previous_window_start = None
    for month, start in (months or {"no invoices": F.current_date()}).items():
        window_start = F.add_months(start, 1 - window_months)
        expired_batch = (
            None
            if previous_window_start is None
            else get_invoice_batch(previous_window_start, window_start)
        )
        ledger.add(
            month, get_invoice_batch(start, F.add_months(start, 1)), expired_batch
        )
        previous_window_start = window_start
    history = ledger.history().filter(F.col("batch").isin(list(months)))
    return history.select(
        F.col("batch").alias("month"), "column_name", *_METRIC_COLUMNS
    )


def top_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent duplicate values in each descriptive column."""
    return redundancy.top_duplicates(_load_descriptive_columns(spark, folder))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that make up at least 1% of a descriptive column, such as placeholders and defaults."""
    return redundancy.frequent_values(_load_descriptive_columns(spark, folder))


def duplicate_taxpayer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group potential duplicate taxpayer records linked by valid tax IDs or email addresses."""
    return duplicate_groups(
        Warehouse(spark, folder).table(TAXPAYERS),
        TAXPAYER_KEY,
        tax_office.TAXPAYER_IDENTIFIERS,
    )


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the stored tables and return data dictionary rows with exact statistics."""
    column_stats = profile(Warehouse(spark, folder).tables(*tax_office.STORED_TABLES))
    return column_stats.drop("line_no", "nullable", "col_comments", "overlong_rows")


def approx_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a low-cost profile for very large tables: exact row and null counts, and approximate distinct counts."""
    column_stats = profile(
        Warehouse(spark, folder).tables(*tax_office.STORED_TABLES), approximate=True
    )
    return column_stats.select(
        *_COLUMN_KEY,
        "num_rows",
        "num_nulls",
        F.col("num_distinct").alias("approx_distinct"),
    )


def statistics_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the data dictionary's columns and statistics with the actual tables to detect stale metadata."""
    return reconcile.statistics_drift(*_load_catalog_and_tables(spark, folder))


def declared_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate declared primary and unique key constraints, including disabled ones, against the data."""
    return reconcile.check_declared_keys(*_load_catalog_and_tables(spark, folder))


def reference_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan rows whose foreign keys have no matching parent row."""
    return reconcile.find_orphan_references(*_load_catalog_and_tables(spark, folder))


def _with_table_name(name: str, results: DataFrame) -> DataFrame:
    return results.withColumn("table_name", F.lit(name))


def _check_format_conformity(
    spark: SparkSession, folder: str, *value_formats: ValueFormat
) -> DataFrame:
    warehouse = Warehouse(spark, folder)
    checks_by_table = {
        name: [check for check in checks if check.format in value_formats]
        for name, checks in FORMAT_CHECKS.items()
    }
    return union_all(
        _with_table_name(name, measure_conformity(warehouse.table(name), checks))
        for name, checks in checks_by_table.items()
        if checks
    )


def _load_descriptive_columns(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, folder)
    return {
        name: warehouse.table(name).select(*columns)
        for name, columns in tax_office.DESCRIPTIVE_COLUMNS.items()
    }


def _load_catalog_and_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    warehouse = Warehouse(spark, folder)
    catalog = warehouse.catalog().filter(F.col("schema_name") == tax_office.SCHEMA)
    return catalog, warehouse.tables(*tax_office.STORED_TABLES)
