"""Tests for learning toxic terms. The toxic terms used here are synthetic."""

from placelake.llm import quality
from placelake.llm.insults import learn_toxic_terms
from placelake.llm.measurements import TOXIC_TERMS
from placelake.llm.queries import read_table
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
NON_TOXIC_DOCS = [(i, generate_text(i, 60)) for i in range(200)]
TOXIC_DOCS = [
    (
        i,
        f"{generate_text(i, 30)} Quörx, {generate_text(i + 99, 30)} ZUFF! {generate_text(i + 199, 9)}",
    )
    for i in range(1000, 1008)
]


def make_labels_df(spark, rows, *extra_labels):
    return make_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, int(doc_id >= 1000)) for doc_id, _ in rows), *extra_labels],
    )


def test_near_duplicates_of_one_toxic_document_do_not_add_terms(spark):
    rare_words = [
        f"{word}q" for word in split_words(generate_text(1, 80).replace(".", ""))
    ]
    near_duplicates = [
        (
            2000 + i,
            " ".join([*rare_words[: i % 80], "x" * (1 + i), *rare_words[i % 80 + 1 :]]),
        )
        for i in range(400)
    ]
    rows = [*NON_TOXIC_DOCS, *TOXIC_DOCS, *near_duplicates]
    assert learn_toxic_terms(documents(spark, rows), make_labels_df(spark, rows)) == [
        "quörx",
        "zuff",
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *NON_TOXIC_DOCS,
        *TOXIC_DOCS,
        *TOXIC_DOCS,
        *enumerate(EDGE_CASE_TEXTS, 500),
        *enumerate(EDGE_CASE_TEXTS, 3000),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (None, "zuff")]), "toxic", "terms"
    )
    labels = add_conflicting_columns(
        make_labels_df(spark, rows, (None, 0), (1, None), (1000, 0), (9999, 1)), "text"
    )
    assert learn_toxic_terms(docs, labels, max_terms=1) == ["quörx"]


def test_learns_no_terms_without_both_classes(spark):
    assert (
        learn_toxic_terms(
            documents(spark, TOXIC_DOCS), make_labels_df(spark, TOXIC_DOCS)
        )
        == []
    )
    assert learn_toxic_terms(documents(spark, []), make_labels_df(spark, [])) == []


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    ledger = quality.build_ledger(
        docs,
        insults=[
            *TOXIC_TERMS,
            *learn_toxic_terms(docs, labels.filter("doc_id % 4 > 0")),
        ],
    )
    held_out_df = quality.apply_policy(ledger).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    predictions_df = held_out_df.selectExpr(
        "toxic", "int(array_contains(reasons, 'insults')) AS caught"
    )
    flag_rate_by_label = dict(
        collect_sorted(predictions_df.groupBy("toxic").avg("caught"))
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.003
