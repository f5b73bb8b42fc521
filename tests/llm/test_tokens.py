"""Test the encoder against the ``tokenizers`` library and token attribution against a per-token reference loop."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from placelake.llm.queries import token_attribution
from placelake.llm.token_counts import ATTRIBUTION_RULES, attribute_tokens, join_fields
from placelake.llm.tokenizer import DEFAULT_TOKENIZER_FILE, Encoder
from tests.helpers import assert_same_rows, make_df, get_executed_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_ids_and_offsets_match_tokenizers_on_random_texts(name):
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t\r'sdtaZ09.,<|é\xa0\x85 　—漢😀\x00\x1fж가",
        "'ll",
        "<|endoftext|>",
        " the",
        "ing",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    texts += [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 2000),
        " " * 5000,
        *(f"a {chr(code_point)}b" for code_point in range(0x21, 0x3100, 3)),
    ]
    expected = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = Encoder(get_tokenizer_path(name))
    ids, counts = encoder.ids(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [encoding.ids for encoding in expected]
    start, end, _ = encoder.spans(pa.array(texts))
    text_offsets = np.repeat(np.cumsum([0, *map(len, texts)])[:-1], counts)
    assert list(zip(start - text_offsets, end - text_offsets)) == [
        span for encoding in expected for span in encoding.offsets
    ]


def test_ids_match_tokenizers_on_full_vocabulary(library):
    texts = [
        f"x {word}"
        for word in library.decode_batch(
            [[token_id] for token_id in range(library.get_vocab_size())]
        )
    ]
    expected = [
        token_id
        for encoding in library.encode_batch(texts, add_special_tokens=False)
        for token_id in encoding.ids
    ]
    assert Encoder().ids(pa.array(texts))[0].tolist() == expected


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rule_matches_reference(spark, library, rule):
    rng, rows, expected = random.Random(2), [], []
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS[2:], generate_text(3, 300)]):
        boundaries = sorted({0, len(text), *rng.choices(range(len(text)), k=40)})
        spans = list(zip(boundaries, boundaries[1:]))
        rows.append(
            (doc_id, text, [{"name": "part", "start": a, "end": b} for a, b in spans])
        )
        token_offsets, token_counts, crossing_counts = (
            library.encode(text, add_special_tokens=False).offsets,
            Counter(),
            Counter(),
        )
        for start, end in token_offsets:
            overlaps = {
                i: min(end, b) - max(start, a)
                for i, (a, b) in enumerate(spans)
                if a < end and start < b
            }
            section_by_rule = {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": max(overlaps, key=overlaps.get),
            }
            token_counts.update(
                {section_by_rule[rule]: 1}
                if rule in section_by_rule
                else {i: n / (end - start) for i, n in overlaps.items()}
            )
            crossing_counts.update(list(overlaps) if len(overlaps) > 1 else [])
        count_type = float if rule == "proportional" else int
        expected += [
            (
                doc_id,
                i,
                count_type(token_counts[i]),
                crossing_counts[i],
                len(token_offsets),
            )
            for i in range(len(spans))
        ]
    docs = make_df(
        spark,
        "doc_id int, text string, parts array<struct<name: string, start: int, end: int>>",
        rows,
    )
    counts_df = attribute_tokens(docs, col("parts"), rule)
    assert_same_rows(
        collect_sorted(
            counts_df, "doc_id", "section", "n_tokens", "n_crossing", "doc_tokens"
        ),
        expected,
    )


def test_handles_gaps_overlaps_and_null_sections(spark):
    spans = [("b", 4, 99), None, ("a", -3, 7), ("ignored", None, 3), ("empty", 2, 1)]
    rows = [
        (1, "one two three", spans),
        (2, "one two three", [("middle", 3, 7)]),
        (3, "one", None),
        (4, None, []),
    ]
    docs = make_df(
        spark,
        "doc_id int, text string, parts array<struct<name: string, start: int, end: int>>",
        rows,
    )
    assert collect_sorted(
        attribute_tokens(docs, col("parts")),
        "doc_id",
        "name",
        "start",
        "end",
        "n_tokens",
    ) == [
        (1, "a", 0, 7, 2),
        (1, "b", 7, 13, 1),
        (1, "empty", 7, 7, 0),
        (2, None, None, None, 2),
        (2, "middle", 3, 7, 1),
        (3, None, None, None, 1),
        (4, None, None, None, 0),
    ]


def test_token_spanning_two_fields_is_counted_once(spark):
    records = make_df(
        spark,
        "doc_id int, prompt string, note string, answer string",
        [(1, "Say hel", None, "lo")],
    )
    counts_df = attribute_tokens(
        join_fields(records, ["prompt", "note", "answer"], ""), col("sections")
    )
    assert collect_sorted(counts_df, "name", "n_tokens", "n_crossing") == [
        ("answer", 0, 1),
        ("note", 0, 0),
        ("prompt", 2, 1),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, [(None, "a\nb"), (1, ""), (1, "")]),
        "sections",
        "n_tokens",
        "name",
    )
    assert collect_sorted(attribute_tokens(docs), "doc_id", "name", "n_tokens") == [
        (None, "paragraph", 1),
        (None, "title", 2),
        (1, None, 0),
        (1, None, 0),
    ]
    assert attribute_tokens(docs.limit(0)).count() == 0


def test_attribution_sums_to_document_totals_without_shuffle(spark, any_dir, library):
    counts_df = token_attribution(spark, any_dir)
    docs = collect_sorted(
        spark.read.parquet(f"{any_dir}/documents.parquet"), "doc_id", "text"
    )
    encodings = library.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert collect_sorted(counts_df.groupBy("doc_id").sum("n_tokens")) == [
        (i, len(encoding)) for (i, _), encoding in zip(docs, encodings)
    ]
