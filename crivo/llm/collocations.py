"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.llm.phrases import PhraseLayout, count_phrases
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import lookup_join, salted_join, top_n_per_group


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
    layout: PhraseLayout = PhraseLayout(),
) -> DataFrame:
    """Score every ``phrase`` of 2 to ``max_words`` words whose count ``a`` within a ``lang`` is at least ``min_count``.

    For each two-way split, ``l`` and ``r`` are the counts of the left and right parts, ``n`` is the language's total
    word count, and ``score`` is floor(1000 * a * n / (l * r)), computed exactly. The lowest-scoring split is used,
    taking the earliest on ties. A phrase is excluded if a longer phrase containing it accounts for at least
    ``nested_percent`` percent of its occurrences.

    See ``count_phrases`` for how words, phrases, nulls, duplicate rows, other columns and empty input are handled.
    """
    phrases_df, totals_df = count_phrases(docs, min_count, max_words, layout)
    splits_df = phrases_df.filter("n_words > 1").selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    )
    left_expr = "substring_index(phrase, ' ', cut)"
    right_expr = "substring_index(phrase, ' ', cut - n_words)"
    parts_expr = f"posexplode(array({left_expr}, {right_expr})) AS (side, part)"
    parts_df = splits_df.selectExpr(
        "lang", "phrase", "occurrences a", "cut", parts_expr
    )
    # Every part of a frequent phrase is also frequent, so the inner join drops no rows.
    part_counts_df = phrases_df.selectExpr("lang", "phrase AS part", "occurrences")
    joined_df = materialize(
        salted_join(parts_df, part_counts_df, ["lang", "part"], "inner")
    )

    split_counts_df = joined_df.groupBy("lang", "phrase", "a", "cut").agg(
        F.min_by("occurrences", "side").alias("l"),
        F.max_by("occurrences", "side").alias("r"),
    )
    scored_df = lookup_join(
        split_counts_df,
        totals_df.withColumnRenamed("total_words", "n"),
        ["lang"],
        "inner",
    ).withColumn(
        "score",
        F.expr("(1000 * cast(a AS decimal(19)) * n) div (cast(l AS decimal(19)) * r)"),
    )
    min_scores_df = scored_df.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("cut")
    )

    # If any longer phrase meets the threshold, a one-word extension does too, so checking direct splits is sufficient.
    nested_df = joined_df.filter(
        f"100 * cast(a AS decimal(19)) >= {nested_percent} * cast(occurrences AS decimal(19))"
    )
    non_nested_df = min_scores_df.join(
        nested_df.selectExpr("lang", "part AS phrase").distinct(),
        ["lang", "phrase"],
        "left_anti",
    )
    return non_nested_df.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def select_top_collocations(collocations_df: DataFrame, limit: int = 2000) -> DataFrame:
    """Return the top ``limit`` collocations per language with a 1-based ``rank``.

    Rows are ranked by descending score, then descending count, then phrase in byte order.
    """
    top_df = top_n_per_group(
        collocations_df, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], limit
    )
    return top_df.select(
        "lang",
        F.col("pos").cast("bigint").alias("rank"),
        *collocations_df.drop("lang").columns,
    )
