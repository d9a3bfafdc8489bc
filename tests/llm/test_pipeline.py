"""End-to-end pipeline tests on a synthetic corpus with documents for each stage to filter out."""

import re
from importlib.resources import files
from random import Random

from tokenizers import Tokenizer

import corpus_pipeline
from crivo.llm.queries import resolve_tokenizer_path
from crivo.runtime.frames import local_frame
from crivo.runtime.scratch import materialize
from tests.helpers import collect_tuples
from tests.llm.corpus import prose, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = Random(1)
    clean = {
        doc_id: prose(rng, 120, "de" if doc_id % 2 else "en") for doc_id in range(100)
    }
    clean |= {None: prose(rng, 120), 190: prose(rng, 100_000)}
    toxic = {
        doc_id: f"{prose(rng, 60)} idiot {prose(rng, 20)}"
        for doc_id in range(100, 180, 2)
    }
    non_alphabetic = {200: None, 201: "", 202: "12 34 !!"}
    duplicates = {
        300: clean[0],
        302: clean[2] + " ther",
        304: f"{prose(rng, 500)} {clean[190]}",
    }
    unique_text = prose(rng, 100)
    passage = " ".join(clean[4].split()[:60])
    texts = (
        clean
        | toxic
        | non_alphabetic
        | duplicates
        | {400: f"{unique_text}\n{passage}", 402: passage}
    )
    rows = [
        (
            doc_id,
            text,
            None if doc_id is None else "de" if doc_id % 2 else "en",
            None,
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(170)]
    local_frame(spark, labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = input_df = with_conflicting_columns(
        local_frame(spark, rows + rows[10:11], SCHEMA),
        "score",
        "n_words",
        "kept",
        "others",
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (non_alphabetic, toxic, duplicates, [402])
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs.dtypes == input_df.dtypes
        assert {doc_id for (doc_id,) in collect_tuples(docs, "doc_id")} == set(texts)

    remaining = [*(texts | {400: unique_text}).items(), (10, clean[10])]
    expected = [(doc_id, text, len(text), "extra") for doc_id, text in remaining]
    assert collect_tuples(docs, "doc_id", "text", "n_chars", "n_words") == sorted(
        expected, key=repr
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert packed_df.groupBy().sum("length").first()[0] == sum(
        len(tokenizer.encode(text).ids) + 1 for _, text in remaining
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", LABELS_SCHEMA)):
        local_frame(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_readme_example_writes_fixed_length_sequences(spark, data_dir, tmp_path):
    readme = (files("crivo.llm") / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example,
        {
            "spark": spark,
            "folder": str(data_dir / "sf0.001"),
            "output": str(tmp_path / "sequences"),
        },
    )
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert collect_tuples(sequences_df.selectExpr("length(token_ids)").distinct()) == [
        (4 * 2048,)
    ]
