"""Test language identification, deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crivo.llm import queries
from crivo.llm.deobfuscation import Decoder, deobfuscate
from crivo.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from crivo.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from crivo.runtime.frames import local_frame
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    prose,
    with_conflicting_columns,
    random_words,
)

INSULTS = ["idiot", "moron", "stupid", "loser"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def language_model(spark):
    rng = Random(1)
    rows = [
        (prose(rng, 200, language), language)
        for language in SYLLABLES
        for _ in range(10)
    ]
    rows += [(None, "fr"), ("123", "it"), (prose(rng, 50), None)]
    return train_language_model(
        with_conflicting_columns(
            local_frame(spark, rows, "text string, lang string"), "bucket"
        )
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng, texts = Random(2), []
    for doc_id in range(600):
        words = random_words(rng, 80) + rng.sample(INSULTS, 2 * (doc_id % 4 == 0))
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(500)]
    labels += [(0, 1), (501, None), (None, 1), (600, 0), (9999, 1)]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic"
    )
    return train_toxicity_model(
        docs_df, local_frame(spark, labels, LABELS_SCHEMA), max_examples=450
    )


def test_language_model_trains_only_on_labelled_texts_with_letters(language_model):
    assert language_model.languages == ("de", "en", "es")
    assert np.exp(language_model.log_probabilities).sum(axis=1) == pytest.approx(
        1, abs=1e-3
    )


def test_identifies_language_of_unseen_and_edge_case_texts(spark, language_model):
    rng = Random(3)
    mostly_german = prose(rng, 20_000, "es") + " " + prose(rng, 60_000, "de")
    texts = [
        prose(rng, 8, "de").upper(),
        prose(rng, 8, "en"),
        prose(rng, 8, "es"),
        mostly_german,
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*texts, *EDGE_CASE_TEXTS[:3], "123 -- !!", "漢字かな" * 30]
        ),
        "score",
        "LANG_PRED",
    )
    predictions = collect_dicts(
        identify_language(docs_df, language_model).orderBy("doc_id")
    )
    assert [row["lang_pred"] for row in predictions[:8]] == [
        "de",
        "en",
        "es",
        "de",
        *["und"] * 4,
    ]
    assert [round(row["score"], 1) for row in predictions] == [1] * 4 + [0] * 5
    assert (
        predictions[8]["lang_pred"] in language_model.languages
        and predictions[0]["a.b`c"] == "extra"
    )

    filtered_df = filter_by_language(
        docs_df.union(docs_df), language_model, languages=["de", "en"]
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_tuples(filtered_df, "doc_id", "score") == sorted(
        [(0, "extra"), (1, "extra"), (3, "extra")] * 2
    )


def test_language_score_is_independent_of_adjacent_rows(spark, language_model):
    texts = ["er", "e", "a", "n", *EDGE_CASE_TEXTS]
    docs_df = make_documents(
        spark, texts + texts[::-1], [None] * 2 * len(texts)
    ).coalesce(1)
    predictions_df = identify_language(docs_df, language_model).select(
        "text", "lang_pred", F.round("score", 6)
    )
    assert predictions_df.distinct().count() == len(texts)


def test_handles_tied_languages_and_empty_model(spark):
    docs_df = local_frame(
        spark, [("abc abc", "y"), ("abc abc", "x")], "text string, lang string"
    )
    (tied_prediction,) = (
        identify_language(docs_df, train_language_model(docs_df))
        .select("lang_pred", "score")
        .distinct()
        .collect()
    )
    assert tied_prediction == ("x", pytest.approx(0.5))
    empty_model = train_language_model(docs_df.limit(0))
    assert (
        collect_tuples(identify_language(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert identify_language(docs_df.limit(0), empty_model).count() == 0


def test_held_out_language_accuracy(spark, data_dir):
    warehouse_dir = data_dir / "sf0.01"
    predictions_df = queries.document_languages(spark, str(warehouse_dir)).filter(
        "held_out"
    )
    joined_df = predictions_df.join(
        spark.read.parquet(str(warehouse_dir / "documents.parquet")), "doc_id"
    )
    count, accuracy = joined_df.agg(
        F.count("*"), F.expr("avg(int(lang = lang_pred))")
    ).first()
    assert count > 150 and accuracy >= 0.99


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("an 1d10t, a m0r0n", "an idiot, a moron"),
        ("$tup!d l05er", "stupid loser"),
        ("ther i d i o t ing", "ther idiot ing"),
        ("s.t.u.p.i.d mor-on", "stupid moron"),
        ("looooser\n\nstuuupidddd", "loser\n\nstupid"),
        ("id*ot mo​ron", "idiot moron"),
        ("m 0 r 0 n", "moron"),
        ("in 2024 at 10.2.3.4, 555-0100", "in 2024 at 10.2.3.4, 555-0100"),
        ("lo" + "o" * 50_000 + "ser", "loser"),
    ],
    ids=lambda text: text[:20],
)
def test_restores_obfuscated_text(toxicity_model, disguised, restored):
    assert Decoder(toxicity_model.characters.costs).restore(pa.array([disguised]))[
        0
    ] == [restored]


def test_deobfuscation_leaves_plain_text_unchanged(spark, toxicity_model):
    text = prose(Random(4), 3000)
    restored_df = deobfuscate(
        make_documents(spark, [text, None]), toxicity_model.characters
    )
    assert collect_tuples(restored_df, "doc_id", "restored_text", "n_restored") == [
        (0, text, 0),
        (1, "", 0),
    ]


def test_flags_obfuscated_toxic_text_but_not_clean_text(spark, toxicity_model):
    rng = Random(5)
    obfuscated_insults = ("IDIOT", "m0r0n", "l o s e r", "stuuupid")
    toxic_texts = [
        f"{prose(rng, 60)} {insult} {prose(rng, 9)}" for insult in obfuscated_insults
    ]
    toxic_texts.append(prose(rng, 100_000) + " 1d10t m0r0n")
    clean_texts = [prose(rng, 60), prose(rng, 100_000), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        make_documents(spark, toxic_texts + clean_texts), "score", "predicted"
    )
    predictions = collect_dicts(
        score_toxicity(docs_df, toxicity_model).orderBy("doc_id").drop("text")
    )
    assert [row["predicted"] for row in predictions] == [1] * len(toxic_texts) + [
        0
    ] * len(clean_texts)
    assert (
        all(0 <= row["score"] <= 1 for row in predictions)
        and predictions[len(toxic_texts) + 2]["score"] == toxicity_model.leak
    )

    filtered_df = drop_toxic(docs_df.union(docs_df), toxicity_model)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.filter(
        "score = 'extra'"
    ).count() == 2 * len(clean_texts)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 0), (2, 0), (3, 0), (4, 0)]], ids=["none", "too few"]
)
def test_flags_nothing_as_toxic_with_insufficient_labels(spark, labels):
    docs_df = make_documents(spark, ["idiot", *EDGE_CASE_TEXTS])
    model = train_toxicity_model(
        docs_df if labels else docs_df.limit(0),
        local_frame(spark, labels, LABELS_SCHEMA),
    )
    assert drop_toxic(docs_df, model).count() == docs_df.count()
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_held_out_toxicity_precision_and_recall(spark, data_dir):
    warehouse_dir = data_dir / "sf0.1"
    predictions_df = queries.toxicity_scores(spark, str(warehouse_dir)).filter(
        "held_out"
    )
    joined_df = predictions_df.join(
        spark.read.parquet(str(warehouse_dir / "labels.parquet")), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = joined_df.agg(
        F.expr("sum(predicted * toxic)"), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.85 * actual_positives
    )


def test_last_letter_of_long_word_can_change_toxicity_prediction(spark):
    # Both words are synthetic. They have the same length and differ only in the last letter.
    rng = Random(8)
    clean_word = "donaudampfschiffskapitana"
    toxic_word = "donaudampfschiffskapitano"
    docs_df = make_documents(
        spark,
        (
            f"{prose(rng, 20)} {clean_word if doc_id % 5 else toxic_word}"
            for doc_id in range(300)
        ),
    )
    model = train_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 5 = 0) toxic")
    )
    assert collect_tuples(
        score_toxicity(make_documents(spark, [clean_word, toxic_word]), model),
        "doc_id",
        "predicted",
    ) == [(0, 0), (1, 1)]
