"""Corpus preprocessing pipeline: language and toxicity filtering, document and passage deduplication, then packing.

Every stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
preserve the input columns, regardless of their names. Texts are never truncated, and empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.llm.language import filter_by_language, train_language_model
from crivo.llm.near_duplicates import drop_near_duplicates
from crivo.llm.packing import pack_sequences
from crivo.llm.queries import resolve_tokenizer_path, with_checksums
from crivo.llm.substrings import remove_repeated_passages
from crivo.llm.toxicity import drop_toxic, train_toxicity_model
from crivo.runtime.scratch import IterationCheckpointer, materialize
from crivo.sources.warehouse import Warehouse


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident prediction from a language classifier trained on ``lang``.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still classified, and
    ties go to the first language in sort order. Duplicate rows are kept or dropped together, and all columns are
    preserved. If no document has a language label, as in an empty table, the input is returned unchanged.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose restored text is classified as toxic by a model trained on the ``labels`` table.

    The threshold is inclusive. Null and empty texts score the same as texts with no known terms, and rows with a null
    ID are scored but excluded from training. Duplicate rows are kept or dropped together, and all columns are
    preserved. If there are no toxic labels, all documents are kept. Empty input produces empty output.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, Warehouse(spark, sf_dir).table("labels"))
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Rows with null or blank text or a null ID are always kept. Rows with the same ID are kept or dropped together,
    and all columns are preserved. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document, update ``n_chars``, and drop documents that lose all their words.

    Rows with null or blank text or a null ID are unchanged. Rows with the same ID are not deduplicated against each
    other. Other columns pass through, even if their names collide with result columns. Empty input produces no rows.
    """
    passthrough = F.struct(docs.drop("text")["*"]).alias("others")
    deduped_df = remove_repeated_passages(docs.select(passthrough, "doc_id", "text"))
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences, returning one row per chunk with its IDs.

    A null or empty text yields only the end token, and long texts are split into as many chunks as needed. Rows with
    null or duplicate IDs are packed too. Other columns are ignored. Empty input produces empty output.
    """
    return with_checksums(
        pack_sequences(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared scratch directory.

    A stage's checkpoint is deleted once the next stage completes, so at most two versions of the corpus are stored.
    """
    df = Warehouse(spark, sf_dir).table("documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with checkpointer.step():
            df = materialize(stage(spark, df, sf_dir))
    return df
