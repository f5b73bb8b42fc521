"""Tests for PII detection and redaction. All names, addresses, numbers and passwords are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from placelake.llm.pii import find_personal_data, fit_tagger, redact
from placelake.llm.pii.examples import generate_training_examples
from placelake.llm.pii.field import ConditionalRandomField, FeatureGraph
from placelake.llm.pii.patterns import KINDS, pattern_spans
from placelake.llm.pii.tagger import Tagger
from placelake.llm.queries import personal_data
from tests.helpers import get_executed_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
    ]
    matches = [
        (m.start(), i, m.end())
        for i, (pattern, is_valid) in enumerate(detectors)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [(KINDS[i], start, end) for start, i, end in sorted(matches)]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        documents(spark, [(i, generate_text(i, 120)) for i in range(300)])
    )


def added(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.tag([text], [pattern_spans(text)], 0.8)[0]
    ]


def test_pattern_spans_match_reference_regexes_on_random_texts():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"ab@@...-_+ ()0129é😀٣",
        "255",
        "256",
        "1.2",
        "4111 1111 1111 1111",
        "+1 555 010",
        "@x.io",
        "0000",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert pattern_spans(text) == reference_pii_spans(text)
        seen_kinds.update(kind for kind, _, _ in pattern_spans(text))
    assert seen_kinds == set(KINDS)


def test_patterns_avoid_catastrophic_backtracking():
    text = "a" * 300_000 + " @ " + "7" * 300_000 + " " + "0" * 5000 + "1.2.3.4"
    assert pattern_spans(text) == [("ip", len(text) - 5007, len(text))]


@pytest.mark.parametrize(
    ("ends", "error"),
    [([[0, 1, 1], [1, 2, 3]], 0.01), ([[0, 1, 2, 0], [1, 2, 3, 3]], 0.03)],
)
def test_marginals_approximate_exact_inference_on_tree_and_cyclic_graphs(ends, error):
    rng = np.random.default_rng(3)
    crf = ConditionalRandomField(rng.normal(size=(3, 4)), rng.normal(size=(3, 3, 2)))
    graph = FeatureGraph(
        np.arange(4)[None], np.array(ends), np.arange(len(ends[0])) % 2
    )
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        edge_scores = crf.edge_weights[labels[ends[0]], labels[ends[1]], graph.kinds]
        exact[labels, range(4)] += np.exp(
            crf.node_weights[labels, range(4)].sum() + edge_scores.sum()
        )
    assert np.abs(crf.marginals(graph) - exact / exact.sum(axis=0)).max() < error


def test_single_cue_tags_distant_and_similar_mentions(tagger):
    filler = generate_text(1, 3000)
    text = f"so Núñez came. {filler} we met Dr. Núñez there. {filler} then NUNEZ left for Lisbon again"
    assert added(tagger, text) == [
        ("name", "Núñez"),
        ("name", "Núñez"),
        ("name", "NUNEZ"),
    ]
    assert added(tagger, text.replace("Dr. ", "")) == []


def test_evidence_propagates_across_long_chain():
    crf = ConditionalRandomField(
        np.array([[0.0, 0.0], [0.0, 9.0]]),
        np.array([[0.0, -20.0], [-20.0, 0.0]])[:, :, None],
    )
    nodes = np.arange(300)
    graph = FeatureGraph(
        (nodes == 0).astype(int)[None],
        np.array([nodes[:-1], nodes[1:]]),
        np.zeros(299, int),
    )
    assert crf.marginals(graph)[1].min() > 0.99


@pytest.mark.parametrize(("before", "after"), [(0, 200), (300, 300), (5000, 0)])
def test_single_cue_tags_any_number_of_mentions(tagger, before, after):
    text = (
        "then Okoro left. " * before
        + "we met Dr. Okoro there. "
        + "then Okoro left. " * after
    )
    assert added(tagger, text) == [("name", "Okoro")] * (before + 1 + after)
    assert added(tagger, text.replace("Dr. ", "")) == []


def test_tags_lowercase_entities_after_cue_or_when_repeated(tagger):
    assert added(tagger, "password: correcthorse") == [("secret", "correcthorse")]
    assert added(tagger, "my name is maria lopez") == [("name", "maria lopez")]
    assert added(tagger, "we met Dr. Okoro there. then okoro left") == [
        ("name", "Okoro"),
        ("name", "okoro"),
    ]


def test_does_not_tag_common_corpus_words_after_cue():
    passages = [
        f"{generate_text(i, 40)} it was in the room and was calm" for i in range(300)
    ]
    tagger = Tagger.train(*generate_training_examples(passages, 1200, seed=0))
    assert (
        added(
            tagger,
            "please contact the office. the patient was in the room and was calm",
        )
        == []
    )


def test_labels_do_not_propagate_across_documents(tagger):
    spans = tagger.tag(["ask Mr. Okoro or Dr", "Okoro is a town"], [[], []], 0.8)
    assert spans == [[("name", 8, 13)], []]


def test_held_out_precision_and_recall_with_no_false_positives_on_clean_text(tagger):
    texts, entities = generate_training_examples(
        [generate_text(i, 70) for i in range(1000, 1300)], 300, seed=99
    )
    predictions = tagger.tag(texts, list(map(pattern_spans, texts)), 0.8)
    expected, predicted = (
        {(i, *span) for i, doc_spans in enumerate(spans) for span in doc_spans}
        for spans in (entities, predictions)
    )
    assert len(expected & predicted) >= 0.85 * len(expected) and len(
        expected & predicted
    ) >= 0.9 * len(predicted)
    clean_texts = [generate_text(i, 400) for i in range(2000, 2200)] + [
        "Echo " * 500,
        "Ding Dong " * 500,
    ]
    assert not any(tagger.tag(clean_texts, [[]] * len(clean_texts), 0.8))


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark, tagger):
    text = "😀 ask Mr. Okoro at a.b@example.org, +4111 1111 1117 or 10.0.0.1; password: hunter2abc9 ok"
    docs = add_conflicting_columns(
        documents(spark, [(1, text), (2, None), (None, ""), (None, "")]), "spans"
    )
    redacted_df = redact(docs, tagger)
    assert redacted_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        redacted_df
    )
    assert collect_sorted(redacted_df, "doc_id", "text") == [
        (None, ""),
        (None, ""),
        (1, "😀 ask Mr. [NAME] at [EMAIL], [PHONE] or [IP]; password: [SECRET] ok"),
        (2, None),
    ]


def test_handles_edge_case_texts_and_empty_input(spark, tagger):
    docs = add_conflicting_columns(
        documents(spark, [(1, text) for text in EDGE_CASE_TEXTS]), "spans", "lot"
    )
    assert collect_sorted(find_personal_data(docs, tagger)) == [(1, [])] * len(
        EDGE_CASE_TEXTS
    )
    assert tagger.tag([""], [[]], 0.8) == [[]]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_matches_reference_on_sample_documents(spark, any_dir):
    results_by_id = {row.doc_id: row for row in personal_data(spark, any_dir).collect()}
    docs = collect_sorted(
        spark.read.parquet(f"{any_dir}/documents.parquet"), "doc_id", "text"
    )
    assert len(results_by_id) == len(docs)
    for doc_id, text in docs:
        spans = reference_pii_spans(text or "")
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = (
            sum(kind == target_kind for kind, _, _ in spans) for target_kind in KINDS
        )
        assert results_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in results_by_id[doc_id].spans.split(",")
            if span and not span.startswith("secret")
        ] == serialized_spans
