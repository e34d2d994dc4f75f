"""Helpers for building small synthetic test corpora."""

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.stop_words import STOP_WORDS
from tests.support import make_df

_SYLLABLES = "ba de fi go ku la me ni or pu ra se ti um ve ché ñu".split()


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    """Generate a mix of synthetic words and stop words, deterministic for a given seed."""
    rng = Random(str(seed))
    return " ".join(
        (
            rng.choice(STOP_WORDS[language])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls, blank text, long texts and words, duplicate rows, and duplicate, null or extreme IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "x" * 5_000),
    (5, generate_text("long", 12_000)),
    (6, generate_text("twice", 40)),
    (6, generate_text("twice", 40)),
    (7, generate_text("one text", 40)),
    (7, generate_text("another text", 40)),
    (None, generate_text("another text", 40)),
    (None, None),
    (
        -(2**63),
        "İß\u00a0日本語 🙂 \x00\x01 e\u0301\u2028 ▁ it's 3.14, <|endoftext|> A.B!!",
    ),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id BIGINT, text STRING", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns set to ``clash``, including some whose names collide with the operators' temporary columns."""
    extra_columns = dict.fromkeys(
        [*column_names, "key", "row", "count", "label", "a.b"]
    )
    return df.select("*", *(F.lit("clash").alias(name) for name in extra_columns))
