"""Small test corpora. All text is synthetic, including the offensive examples."""

from collections.abc import Iterable
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.llm.pretokens import TOKEN_ID_DTYPE
from crivo.runtime.frames import local_frame

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly".split(),
    "de": "sch ein ung keit ver ge ach lich pf tz ü ö ber zu".split(),
    "es": "ción os as ll rr ado mente ue ja ñ ci bo ta que".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "123 456 -- !!",
    "It's  they'll\n\n we'VE  ' s\x1c\x1f\x85x\xa0 　 y  ",
    "İstanbul ß ǅ é 漢字かな 🙂👩‍👩‍👧 \x00 ﻿",
    "<|endoftext|> <s> </s> <0x0A> ▁a▁▁b",
]


def random_words(rng: Random, num_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def prose(rng: Random, num_words: int, language: str = "en") -> str:
    return " ".join(random_words(rng, num_words, language))


def make_edge_case_texts() -> list[str | None]:
    rng = Random(1)
    fragments = [
        *"aZ9 \n\t\r'.,-_é漢🙂\xa0\x85 \x1c",
        "'s",
        "'ll",
        "  ",
        "the",
        "À",
        "¡",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "ab" * 10_000,
        " " * 5000,
        prose(rng, 20_000, "de"),
        *EDGE_CASE_TEXTS,
    ]


def unpack_token_ids(token_ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(token_ids, TOKEN_ID_DTYPE).tolist())


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = list(enumerate(texts) if ids is None else zip(ids, texts))
    return local_frame(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, names the operators use internally, and a name that needs escaping."""
    conflicting_names = (
        "id",
        "row",
        "_row",
        "_0",
        "key",
        "block",
        "group",
        "count",
        "a.b`c",
    )
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*names, *conflicting_names))
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
