"""Helpers that generate synthetic text and document DataFrames for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "la",
    "mé",
    "ni",
    "po",
    "rü",
    "sa",
    "te",
    "vi",
    "zo",
]


def words(
    rng: random.Random, count: int, syllable_range: tuple[int, int] = (2, 4)
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(*syllable_range)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def perturb_text(rng: random.Random, text: str, num_changes: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    id_text_pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})
