"""Helpers for building small synthetic corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a\x00b \x1c c\x85d\xa0e f　g",
    "  Ünï cödé 漢字 😀👍🏽 é it's I'LL \n\n\n 12345 ½  ",
    "before  <|endoftext|> after<|endoftext|>\n\n <|endoftext|",
    "x" * 20_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, one that needs quoting, and an unhashable map."""
    extra_columns = dict.fromkeys(["row", "a.b", *names], lit("extra"))
    return df.withColumns(extra_columns | {"meta": create_map(lit("k"), lit("v"))})


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text from random pseudo-words, with a few sentences per line."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(
            rng.choices(
                ["ba", "ko", "ri", "tu", "len", "mo", "sha", "é", "vin"],
                k=rng.randint(1, 4),
            )
        )
        is_sentence_start = i % 9 == 0
        separator = ".\n" if i % 36 == 35 else ". " if i % 9 == 8 else " "
        words.append((word.capitalize() if is_sentence_start else word) + separator)
    return "".join(words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
