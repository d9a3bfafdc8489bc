"""Classifiers trained on well-named columns to predict semantic tags and name prefixes for poorly named ones."""

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions import formats
from crivo.functions.names import token_string, tokenize_name, strip_prefix
from crivo.functions.text import nullify_placeholders
from crivo.operators.catalog import COLUMN_IDENTITY
from crivo.operators.conformity import ColumnCheck, validate_columns
from crivo.operators.rules import has_standard_prefix
from crivo.runtime.frames import local_frame
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import lookup_join
from crivo.settings import DEFAULT_SETTINGS, RuleSettings
from crivo.sources.samples import CELL_KEY, SAMPLE_KEY, FetchedRows

NO_TAG = "NONE"

# One in this many examples is held out from training for evaluation.
HOLD_OUT_EVERY = 5

# Total weight of a column's values, in observations, distributed across their shapes.
_COLUMN_WEIGHT = 8
_SHAPE_LEVELS = 3
# Number of feature hashing buckets, which bounds the model size and the feature count per example.
_FEATURE_SLOTS = 2**15
_SMOOTHING = 0.01


class ClassificationResult(NamedTuple):
    """Predictions and metrics. ``accuracy`` is measured on the ``held_out`` examples, and is None if there are none."""

    predictions: DataFrame
    held_out: int
    accuracy: float | None

    @property
    def evaluation(self) -> DataFrame:
        """The evaluation metrics as a single-row DataFrame."""
        metrics = [(self.held_out, self.accuracy)]
        return local_frame(
            self.predictions.sparkSession, metrics, "held_out bigint, accuracy double"
        )


def learn_semantic_tags(samples: FetchedRows) -> ClassificationResult:
    """Predict each sampled column's semantic tag from its values alone.

    Labels are inferred from column names, so a confident ``predicted_tag`` on a column whose ``name_tag`` is NONE
    indicates content that the name does not reflect. The holdout split is by table.
    """
    checks = [
        ColumnCheck("cell_text", formats.CPF),
        ColumnCheck("cell_text", formats.CNPJ),
    ]
    shape_counts = (
        validate_columns(samples.cells(), checks)
        .withColumn("value", nullify_placeholders("cell_text"))
        .groupBy(
            *CELL_KEY, _shape_slots(F.col("value"), F.col("verdicts")).alias("slots")
        )
        .agg(F.count("value").alias("values"))
        .filter(F.col("values") > 0)
    )
    column_terms = (
        shape_counts.withColumn("slot", F.explode("slots"))
        .groupBy(*CELL_KEY, "slot")
        .agg(F.sum("values").alias("uses"))
        .groupBy(*CELL_KEY)
        .agg(
            F.collect_list(F.struct("slot", "uses")).alias("terms"),
            F.sum("uses").alias("all_uses"),
        )
    )

    def to_weighted_feature(term: Column) -> Column:
        return _feature(
            term["slot"],
            term["uses"] * _SHAPE_LEVELS * _COLUMN_WEIGHT / F.col("all_uses"),
        )

    splits = (
        samples.keyed()
        .groupBy(*SAMPLE_KEY)
        .agg((F.min("row_seq") % HOLD_OUT_EVERY == 0).alias("held_out"))
    )
    examples = lookup_join(column_terms, splits, SAMPLE_KEY).select(
        F.col("scope").alias("owner"),
        F.col("table_key").alias("table_name"),
        F.col("column_key").alias("column_name"),
        F.coalesce(
            formats.infer_format_tag(token_string("column_key")), F.lit(NO_TAG)
        ).alias("name_tag"),
        "held_out",
        F.transform("terms", to_weighted_feature).alias("features"),
    )
    return _classify(examples, "name_tag", "predicted_tag", NO_TAG)


def learn_column_prefixes(
    catalog: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> ClassificationResult:
    """Predict the standard prefix of every catalog row from its data type, key flags and the rest of its name."""
    name = F.upper("column_name")
    words = F.col("words")
    prefix = F.when(has_standard_prefix(settings), F.substring_index(name, "_", 1))
    type_name = F.upper("data_type")
    first_word = F.get(words, 0)
    key_flags = F.concat_ws(",", "is_pk", "is_fk", "is_unique")
    raw_features = {
        "type": [type_name],
        "size": [type_name, "data_length", "data_scale"],
        "keys": [key_flags, "nullable"],
        "own": [key_flags, F.arrays_overlap(words, tokenize_name("table_name"))],
        "word": [first_word],
        "word and type": [first_word, type_name],
        "word and keys": [first_word, key_flags],
        "size and keys": [type_name, "data_length", "data_scale", key_flags],
    }
    terms = [
        F.concat_ws("|", F.lit(feature_name), *parts)
        for feature_name, parts in raw_features.items()
    ]
    examples = catalog.withColumn("words", tokenize_name(strip_prefix(name))).select(
        *COLUMN_IDENTITY,
        prefix.alias("actual_prefix"),
        (prefix.isNotNull() & (F.col("line_no") % HOLD_OUT_EVERY == 0)).alias(
            "held_out"
        ),
        F.array(*[_feature(_feature_index(term), F.lit(1)) for term in terms]).alias(
            "features"
        ),
    )
    return _classify(examples, "actual_prefix", "predicted_prefix", "TXT")


def _shape_slots(value: Column, check_results: Column) -> Column:
    """Hash a value's shape to feature indices at three levels of detail: digit runs collapsed, digit runs preserved,
    and character classes with check digit results."""
    digit_shape = F.regexp_replace(
        F.regexp_replace(value, r"[\p{L}\p{M}]+", "a"), "[0-9]", "9"
    )
    short_shape = F.regexp_replace(digit_shape, "9+", "9")
    flags = F.concat_ws(
        ",",
        *[digit_shape.contains(char) for char in "a9@"],
        check_results.cast("string"),
    )
    # Hash the shapes to avoid shuffling long strings.
    return F.array(
        *[
            _feature_index(F.lit(level), shape)
            for level, shape in enumerate((short_shape, digit_shape, flags))
        ]
    )


def _feature_index(*term_parts: Column) -> Column:
    return F.pmod(F.xxhash64(*term_parts), _FEATURE_SLOTS).cast("int")


def _feature(index: Column, weight: Column) -> Column:
    return F.struct(index.alias("slot"), weight.cast("double").alias("weight"))


def _classify(
    examples: DataFrame, label_col: str, prediction_col: str, default_label: str
) -> ClassificationResult:
    """Fit naive Bayes in one pass on the labeled examples that are not ``held_out``, then score all examples."""
    indexed = materialize(
        examples.withColumn("example_no", F.monotonically_increasing_id())
    )
    training = indexed.filter(F.isnotnull(label_col) & ~F.col("held_out"))
    weight = F.aggregate("features.weight", F.lit(0.0), lambda acc, x: acc + x)
    classes = sorted(
        training.groupBy(label_col).agg(F.count("*"), F.sum(weight)).collect()
    )
    classified = indexed.withColumns(
        {prediction_col: F.lit(default_label), "confidence": F.lit(0.0)}
    )
    if classes:
        max_score = F.array_max("evidence")
        labels = F.lit([label for label, _, _ in classes])
        predicted_label = F.element_at(
            labels, F.array_position("evidence", max_score).cast("int")
        )
        confidence = 1 / F.aggregate(
            "evidence", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
        )
        scored = indexed.join(
            _log_likelihoods(indexed, training, label_col, classes), "example_no"
        )
        classified = scored.withColumns(
            {prediction_col: predicted_label, "confidence": confidence}
        )

    predictions = materialize(
        classified.select(
            *examples.drop("features").columns, prediction_col, "confidence"
        )
    )
    is_correct = (F.col(prediction_col) == F.col(label_col)).cast("int")
    return ClassificationResult(
        predictions,
        *predictions.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first(),
    )


def _log_likelihoods(
    examples: DataFrame,
    training: DataFrame,
    label_col: str,
    classes: list[tuple[str, int, float]],
) -> DataFrame:
    """Compute each example's log-likelihood per class. ``classes`` lists (label, example count, total weight)."""
    class_weights = [
        F.sum(F.when(F.col(label_col) == label, F.col("weight")))
        for label, _, _ in classes
    ]
    model = (
        training.select(label_col, F.inline("features"))
        .groupBy("slot")
        .agg(F.array(*class_weights).alias("seen"))
    )

    def score_class(index: int, class_size: int, total_weight: float) -> Column:
        feature_weight = F.coalesce(F.col("seen")[index], F.lit(0.0))
        probability = (feature_weight + _SMOOTHING) / (
            total_weight + _SMOOTHING * _FEATURE_SLOTS
        )
        return log(class_size) + F.sum(F.col("weight") * F.log(probability))

    joined_features = lookup_join(
        examples.select("example_no", F.inline("features")), model, ["slot"]
    )
    scores = [
        score_class(index, class_size, total_weight)
        for index, (_, class_size, total_weight) in enumerate(classes)
    ]
    return joined_features.groupBy("example_no").agg(F.array(*scores).alias("evidence"))
