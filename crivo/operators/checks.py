"""Run the checks from ``rule_candidates`` against table data.

Each cell is validated once. Before the shuffle, a format check is reduced to two counters and a heap of its first
invalid values. Duplicate checks shuffle fingerprints of at most 32 bytes; a short value is its own fingerprint.
A column is rescanned only if one of its most frequent duplicates is a long value, to recover the original text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.choices import or_empty_array, translate
from crivo.functions.formats import STANDARD_FORMATS, ValueFormat
from crivo.functions.numbers import format_decimals, percent, percent_valid
from crivo.functions.text import DIGEST_BYTES, fingerprint, nullify_placeholders
from crivo.operators.candidates import FORMAT_METRIC, FROM_STATISTICS, REDUNDANCY_METRIC
from crivo.operators.catalog import COLUMN_IDENTITY
from crivo.operators.conformity import validate_by_tag
from crivo.operators.redundancy import top_n_with_ties, distinct_sketch
from crivo.runtime.frames import with_projection_barrier, union_all, union_in_batches
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import (
    TOP_K_AGG_SETTINGS,
    fits_broadcast,
    lookup_join,
    estimate_row_bytes,
    salted_join,
    apply_bloom_filter,
    collect_smallest,
)
from crivo.runtime.tuning import BROADCAST_BYTES, session_settings
from crivo.sources.samples import CELL_KEY, SAMPLE_KEY, Sample, SampleSource

UNIQUENESS_METRIC = "Uniqueness"
AVAILABLE = "AVAILABLE"
NOT_AVAILABLE = "NOT_AVAILABLE"

ISSUE_MESSAGES = {
    "INVALID_FORMAT": "Some values do not have the format that the column's name announces.",
    "DUPLICATE_VALUES": "Some values occur more than once.",
    "MISSING_SAMPLE": "The source has no rows of this table.",
    "MISSING_COLUMN": "The table's rows lack this column.",
    "NO_VALUES": "The column holds nothing but nulls and fillers.",
    "UNSUPPORTED_METRIC": "No check computes this metric.",
}

_CHECK_KIND = ("metric", "semantic_tag", "expected_format")
CHECK_KEY = (*CELL_KEY, *_CHECK_KIND)
_LABELS = (
    *COLUMN_IDENTITY,
    "owner",
    "metric",
    "dimension",
    "semantic_tag",
    "priority",
    "calculation_method",
)


@dataclass(frozen=True)
class _Scan:
    """A sample and its ``checks``, keyed by ``check_id``. ``few_checks`` is true if they can be broadcast."""

    sample: Sample
    checks: DataFrame
    few_checks: bool

    def values(self, check_subset: DataFrame | None = None) -> DataFrame:
        """Return the cells for all checks or ``check_subset``, each with its check and evaluable ``value``."""
        checks = self.checks if check_subset is None else check_subset
        match_cells = _broadcast_join_cells if self.few_checks else _prefilter_cells
        return match_cells(self.sample.cells_for(checks), checks).withColumn(
            "value", nullify_placeholders("cell_text")
        )


# Aggregates a scan's values to one row per ``check_id``. The result must include ``evaluated_rows``.
Measure = Callable[[_Scan], DataFrame]


def run_checks(
    candidates: DataFrame,
    source: SampleSource,
    formats: Sequence[ValueFormat] = STANDARD_FORMATS,
    max_examples: int = 5,
) -> DataFrame:
    """Return each candidate with its ``evaluated_rows``, ``invalid_rows``, ``issue`` (or '') and ``examples`` array.

    For duplicate checks, invalid rows are occurrences after the first, and examples are the most frequent duplicates.
    """
    findings = compute_findings(
        distinct_checks(candidates, source.scope()), source, formats, max_examples
    )
    return build_check_results(candidates, source.scope(), findings)


def distinct_checks(candidates: DataFrame, scope: Column) -> DataFrame:
    """Return the distinct ``CHECK_KEY`` values of candidates that need a scan. Duplicate candidates share a scan."""
    return _keyed(candidates, scope).filter("scanned").select(*CHECK_KEY).distinct()


def compute_findings(
    checks: DataFrame,
    source: SampleSource,
    formats: Sequence[ValueFormat] = STANDARD_FORMATS,
    max_examples: int = 5,
) -> DataFrame:
    """Compute findings for the ``distinct_checks`` whose tables have rows in ``source``.

    Each finding has ``fetched_rows`` and, if the column exists, ``evaluated_rows``, ``invalid_rows`` and ``examples``.
    """
    return _measure_source(
        checks, source, partial(_count_violations, formats=formats, limit=max_examples)
    )


def build_check_results(
    candidates: DataFrame, scope: Column, findings: DataFrame
) -> DataFrame:
    """Build the ``run_checks`` result from findings that may have been computed at different times."""
    joined = _with_findings(candidates, scope, findings)
    issue = (
        F.when(~_is_supported(), "UNSUPPORTED_METRIC")
        .when(_uses_statistics(), "")
        .when(F.col("availability") != AVAILABLE, F.col("availability"))
        .when(F.col("invalid_rows") == 0, "")
        .when(F.col("metric") == FORMAT_METRIC, "INVALID_FORMAT")
        .otherwise("DUPLICATE_VALUES")
    )
    counts = {
        name: F.when(_uses_statistics(), declared_count).otherwise(
            F.coalesce(name, F.lit(0))
        )
        for name, declared_count in _declared_counts().items()
    }
    return joined.withColumns(
        {**counts, "issue": issue, "examples": or_empty_array("examples")}
    )


def redundancy_from_statistics(candidates: DataFrame) -> DataFrame:
    """Score the duplicate checks that need only data dictionary statistics, without reading any table."""
    return score_counts(
        candidates.filter(_uses_statistics()).withColumns(_declared_counts())
    )


def with_availability(candidates: DataFrame, source: SampleSource) -> DataFrame:
    """Return the candidates that need a scan, with ``fetched_rows``, ``evaluated_rows`` and ``availability``."""

    def count_evaluated_rows(scan: _Scan) -> DataFrame:
        return (
            scan.values()
            .groupBy("check_id")
            .agg(F.count("value").alias("evaluated_rows"))
        )

    return _measure_candidates(
        candidates.filter(_needs_scan()), source, count_evaluated_rows
    )


def estimate_redundancy(candidates: DataFrame, source: SampleSource) -> DataFrame:
    """Return the available duplicate checks with an ``approx_distinct`` count, shuffling HLL sketches, not values."""

    def estimate_distinct(scan: _Scan) -> DataFrame:
        values = scan.values()
        evaluated_count = F.count("value")
        distinct_count = F.least(
            F.hll_sketch_estimate(distinct_sketch(F.col("value"))), evaluated_count
        )
        return values.groupBy("check_id").agg(
            evaluated_count.alias("evaluated_rows"),
            distinct_count.alias("approx_distinct"),
        )

    estimated = _measure_candidates(
        candidates.filter(_needs_scan() & (F.col("metric") == REDUNDANCY_METRIC)),
        source,
        estimate_distinct,
    )
    available = estimated.filter(F.col("availability") == AVAILABLE)
    return available.withColumn(
        "approx_score", percent("approx_distinct", "evaluated_rows")
    )


def score_counts(counts: DataFrame) -> DataFrame:
    """Add ``valid_rows``, ``score`` and ``status`` to each row of counts.

    Each evaluated duplicate check also produces a uniqueness row with the same counts, scored as percent distinct.
    """
    uses_statistics = _uses_statistics()
    is_evaluated = uses_statistics | (F.col("evaluated_rows") > 0)
    metric_row = F.struct(
        "metric",
        F.when(is_evaluated, percent_valid("invalid_rows", "evaluated_rows")).alias(
            "score"
        ),
        F.when(uses_statistics, "CALCULATED_METADATA")
        .when(is_evaluated, "CALCULATED")
        .otherwise(NOT_AVAILABLE)
        .alias("status"),
    )
    uniqueness_row = F.struct(
        F.lit(UNIQUENESS_METRIC).alias("metric"),
        percent("valid_rows", "evaluated_rows").alias("score"),
        F.when(uses_statistics, "CALCULATED_METADATA")
        .otherwise("CALCULATED_SAMPLE")
        .alias("status"),
    )
    rows = F.when(
        is_evaluated & (F.col("metric") == REDUNDANCY_METRIC),
        F.array(metric_row, uniqueness_row),
    ).otherwise(F.array(metric_row))
    with_valid_rows = counts.withColumn(
        "valid_rows", F.col("evaluated_rows") - F.col("invalid_rows")
    )
    return with_valid_rows.select(
        *with_valid_rows.drop("metric").columns, F.inline(rows)
    )


def data_metrics(results: DataFrame) -> DataFrame:
    """Build the metrics section of a data report from ``run_checks`` results."""
    is_uniqueness = F.col("metric") == UNIQUENESS_METRIC
    return score_counts(results.filter(_is_supported())).select(
        *_LABELS,
        F.when(is_uniqueness, "distinct_ratio")
        .otherwise(F.col("rule_type"))
        .alias("rule_type"),
        "expected_format",
        "evaluated_rows",
        "valid_rows",
        "invalid_rows",
        "score",
        F.coalesce(format_decimals("score"), F.lit("N/A")).alias("value"),
        "status",
        F.when(is_uniqueness, "").otherwise(F.col("issue")).alias("issue"),
        F.when(is_uniqueness, "")
        .otherwise(F.array_join("examples", " | "))
        .alias("examples"),
    )


def data_issues(results: DataFrame) -> DataFrame:
    """Build the issues section of a data report from ``run_checks`` results."""
    return results.filter(F.col("issue") != "").select(
        *_LABELS,
        "issue",
        translate("issue", ISSUE_MESSAGES).alias("message"),
        "invalid_rows",
        F.array_join("examples", " | ").alias("examples"),
    )


def _is_supported() -> Column:
    return F.col("metric").isin(FORMAT_METRIC, REDUNDANCY_METRIC)


def _uses_statistics() -> Column:
    return (F.col("metric") == REDUNDANCY_METRIC) & (
        F.col("calculation_method") == FROM_STATISTICS
    )


def _needs_scan() -> Column:
    return _is_supported() & ~_uses_statistics()


def _declared_counts() -> dict[str, Column]:
    non_null_count = F.greatest(F.try_subtract("num_rows", "num_nulls"), F.lit(0))
    return {
        "evaluated_rows": non_null_count,
        "invalid_rows": F.try_subtract(
            non_null_count, F.least("num_distinct", non_null_count)
        ),
    }


def _keyed(candidates: DataFrame, scope: Column) -> DataFrame:
    join_keys = {
        "scope": scope,
        "table_key": F.upper("table_name"),
        "column_key": F.upper("column_name"),
    }
    return candidates.withColumns({**join_keys, "scanned": _needs_scan()})


def _measure_candidates(
    candidates: DataFrame, source: SampleSource, measure: Measure
) -> DataFrame:
    findings = _measure_source(
        distinct_checks(candidates, source.scope()), source, measure
    )
    return _with_findings(candidates, source.scope(), findings)


def _measure_source(
    checks: DataFrame, source: SampleSource, measure: Measure
) -> DataFrame:
    checks_with_ids = materialize(
        checks.select(*CHECK_KEY, F.monotonically_increasing_id().alias("check_id"))
    )
    return union_in_batches(
        _measure_sample(sample, measure) for sample in source.read(checks_with_ids)
    )


def _with_findings(
    candidates: DataFrame, scope: Column, findings: DataFrame
) -> DataFrame:
    """Join findings to the candidates that need a scan and add ``availability``."""
    scan_findings = findings.withColumn("scanned", F.lit(True))
    joined = lookup_join(
        _keyed(candidates, scope), scan_findings, [*CHECK_KEY, "scanned"]
    )
    availability = (
        F.when(F.isnull("fetched_rows"), "MISSING_SAMPLE")
        .when(F.isnull("evaluated_rows"), "MISSING_COLUMN")
        .when(F.col("evaluated_rows") == 0, "NO_VALUES")
        .otherwise(AVAILABLE)
    )
    result = joined.withColumn("availability", availability).fillna(
        0, ["fetched_rows", "evaluated_rows"]
    )
    return result.drop(*CELL_KEY, "scanned")


def _measure_sample(sample: Sample, measure: Measure) -> DataFrame:
    """Apply ``measure`` and return one row per check whose table has rows in the sample."""
    non_empty_tables = sample.tables.filter(F.col("fetched_rows") > 0)
    if can_broadcast := fits_broadcast(sample.checks):
        checks = sample.checks
        matched_checks = non_empty_tables.join(F.broadcast(checks), list(SAMPLE_KEY))
    else:
        checks = sample.checks.withColumn("check_id", _computed_check_id())
        matched_checks = salted_join(checks, non_empty_tables, SAMPLE_KEY, "inner")
    return matched_checks.join(
        measure(_Scan(sample, checks, can_broadcast)), "check_id", "left"
    ).drop("check_id")


def _broadcast_join_cells(cells: DataFrame, checks: DataFrame) -> DataFrame:
    return cells.join(F.broadcast(checks), list(CELL_KEY))


def _prefilter_cells(cells: DataFrame, checks: DataFrame) -> DataFrame:
    """Match cells to checks that are too large to broadcast, without shuffling the cells.

    There are only as many check kinds as formats, so each cell is paired with every kind, and Bloom filters keep the
    pairs that may be in ``checks``. The few false positives are still measured, but their IDs match no check.
    """
    kinds = checks.select(*_CHECK_KIND).distinct().collect()
    kinds_array = F.array(*(F.struct(*map(F.lit, kind)) for kind in kinds))
    typed_kinds = kinds_array.cast(
        "array<struct<" + ", ".join(f"{name} string" for name in _CHECK_KIND) + ">>"
    )
    candidate_pairs = apply_bloom_filter(cells, checks, CELL_KEY).select(
        "*", F.inline(typed_kinds)
    )
    return apply_bloom_filter(candidate_pairs, checks, CHECK_KEY).withColumn(
        "check_id", _computed_check_id()
    )


def _computed_check_id() -> Column:
    """Return a 128-bit hash of the ``CHECK_KEY`` columns."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *CHECK_KEY).alias(half) for half in ("high", "low"))
    )


def _count_violations(
    scan: _Scan, formats: Sequence[ValueFormat], limit: int
) -> DataFrame:
    """Count evaluable values and violations (invalid or duplicate values) per check, with example violations."""
    is_format = F.col("metric") == FORMAT_METRIC

    def validate_formats(values: DataFrame) -> DataFrame:
        return validate_by_tag(
            values, formats, own_pattern=F.when(is_format, F.col("expected_format"))
        )

    # Counting fingerprints is faster separately from the top-k heaps, and adds no table scan on a columnar source.
    if scan.sample.columnar:
        passes = [
            validate_formats(scan.values(scan.checks.filter(is_format))),
            scan.values(scan.checks.filter(~is_format)),
        ]
    else:
        passes = [validate_formats(scan.values())]
    # Values that occur once get a null digest after the first aggregation, so they roll up into the check's totals.
    with session_settings(scan.checks.sparkSession, TOP_K_AGG_SETTINGS):
        digest_counts = materialize(
            union_all(_count_values(values, limit) for values in passes)
            .withColumn(
                "offences", F.expr("if(digest IS NULL, miswritten, occurrences - 1)")
            )
            .groupBy(
                "check_id",
                F.expr("if(occurrences > 1, digest, NULL) digest"),
                "examples",
            )
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.sum("offences").alias("offences"),
            )
        )
    counts = digest_counts.groupBy("check_id", "examples").agg(
        F.sum("occurrences").alias("evaluated_rows"),
        F.sum("offences").alias("invalid_rows"),
    )
    duplicates = digest_counts.filter("digest IS NOT NULL").select(
        "check_id", "digest", "occurrences"
    )
    if not limit or duplicates.isEmpty():
        return counts
    joined = counts.join(
        _top_duplicate_values(scan, duplicates, limit), "check_id", "left"
    )
    return joined.withColumn("examples", F.coalesce("most_repeated", "examples")).drop(
        "most_repeated"
    )


def _count_values(values: DataFrame, limit: int) -> DataFrame:
    """Count ``occurrences`` per check and ``digest``. Format checks have a null digest and, given a ``valid`` column,
    report the number of invalid values in ``miswritten`` and the first ``limit`` of them in ``examples``.
    """
    is_format = F.col("metric") == FORMAT_METRIC
    is_validated = "valid" in values.columns
    invalid_value = (
        F.when(is_format & ~F.col("valid"), F.struct("position", "value"))
        if is_validated
        else F.lit(None)
    )
    projected = values.select(
        "check_id",
        F.when(~is_format, fingerprint(F.col("value"))).alias("digest"),
        F.isnotnull("value").alias("evaluable"),
        invalid_value.alias("offender"),
    )
    examples = (
        collect_smallest(F.col("offender"), limit)["value"]
        if is_validated and limit
        else F.array().cast("array<string>")
    )
    return projected.groupBy("check_id", "digest").agg(
        F.count_if("evaluable").alias("occurrences"),
        F.count("offender").alias("miswritten"),
        examples.alias("examples"),
    )


def _top_duplicate_values(scan: _Scan, duplicates: DataFrame, limit: int) -> DataFrame:
    """Return the original values of each check's most frequent duplicate digests, breaking ties by value."""
    top_digests = materialize(
        top_n_with_ties(duplicates, "check_id", limit, scan.few_checks)
    )
    is_hashed = F.octet_length("digest") == DIGEST_BYTES
    resolved = top_digests.filter(~is_hashed).select(
        "check_id", "occurrences", F.col("digest").cast("string").alias("value")
    )

    unresolved = top_digests.filter(is_hashed)
    join_keys = ["check_id", "digest"]
    if unresolved_bytes := unresolved.agg(
        F.sum(estimate_row_bytes(unresolved))
    ).first()[0]:
        values = scan.values(
            scan.checks.join(
                unresolved.select("check_id").distinct(), "check_id", "left_semi"
            )
        )
        long_values = with_projection_barrier(values, "value").filter(
            F.octet_length("value") >= DIGEST_BYTES
        )
        hashed_values = with_projection_barrier(
            long_values.withColumn("digest", fingerprint(F.col("value"))), "digest"
        )
        if unresolved_bytes <= BROADCAST_BYTES.of(unresolved.sparkSession):
            matched = hashed_values.join(F.broadcast(unresolved), join_keys)
        else:
            key_counts = unresolved.withColumnRenamed("occurrences", "count")
            matched = salted_join(
                apply_bloom_filter(hashed_values, unresolved, join_keys),
                unresolved,
                join_keys,
                "inner",
                key_counts,
            )
        resolved = resolved.unionByName(matched.select(*resolved.columns).distinct())

    sort_key = F.struct(-F.col("occurrences"), "value")
    return resolved.groupBy("check_id").agg(
        collect_smallest(sort_key, limit)["value"].alias("most_repeated")
    )
