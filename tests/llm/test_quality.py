import random
import re
from collections import Counter

import pytest

from placelake.llm import quality
from placelake.llm.queries import quality_rules
from tests.helpers import sort_rows, get_executed_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
GOOD_TEXT = generate_text(1, 200)
# Each text is constructed to fail only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(2, 49),
    "repeated_phrases": "buy it now " * 40,
    "many_symbols": GOOD_TEXT.replace(" ", "# "),
    "odd_word_length": " ".join(word * 9 for word in split_words(GOOD_TEXT)),
    "few_real_words": GOOD_TEXT + "".join(f" {n}" for n in range(100, 300)),
    "repeated_lines": "\n".join(
        f"click here\n{word}x" for word in sorted(set(split_words(GOOD_TEXT)))
    ),
    "shouting": GOOD_TEXT.upper(),
    "insults": f"You IDIOT, {GOOD_TEXT} moron!",
}


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        GOOD_TEXT,
        generate_text(3, 50),
        *LOW_QUALITY_TEXTS.values(),
        "BUY IT NOW " * 10,
    ]
    return quality.write_ledger(
        documents(spark, enumerate(texts)),
        str(tmp_path_factory.mktemp("quality") / "ledger"),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [*"ab  \n\n\r\t#|é😀\xa0", "longerthaneight1", "longerthaneight2"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 250_000),
        *("".join(rng.choices(fragments, k=n % 60)) for n in range(2000)),
    ]
    rows = [*enumerate(texts), (None, "a a a a"), (1, "")]
    ledger_df = quality.build_ledger(
        add_conflicting_columns(documents(spark, rows), "n_words", "failed", "measured")
    )
    assert collect_sorted(ledger_df, *METRIC_COLUMNS) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_its_target_text(ledger):
    results = collect_sorted(quality.apply_policy(ledger), "doc_id", "kept", "reasons")
    assert [row[1:] for row in results] == [
        (True, []),
        (True, []),
        *((False, [name]) for name in LOW_QUALITY_TEXTS),
        (False, ["too_few_words", "repeated_phrases", "shouting"]),
    ]


def test_ablations_match_applying_policy_without_each_rule(ledger):
    failure_masks = [failed for (failed,) in collect_sorted(ledger, "failed")]
    expected = [
        (
            policy.version,
            rule.name,
            sum(failed >> rule.bit & 1 for failed in failure_masks),
            sum(failed & policy.mask == 0 for failed in failure_masks),
            sum(
                failed & policy.mask & ~(1 << rule.bit) == 0 for failed in failure_masks
            ),
        )
        for policy in quality.POLICIES
        for rule in policy.rules
    ]
    actual = collect_sorted(
        quality.compute_rule_ablations(ledger),
        "policy",
        "rule",
        "n_failed",
        "n_kept",
        "n_kept_without",
    )
    assert actual == sorted(expected)
    policy_diff = collect_sorted(
        quality.compare_policies(ledger, quality.BASE_POLICY, quality.STANDARD_POLICY)
    )
    assert policy_diff == [(False, False, 3), (True, False, 6), (True, True, 2)]


def test_new_rule_can_be_evaluated_from_stored_metrics(ledger):
    policy = quality.QualityPolicy(
        "3", (quality.QualityRule(40, "under_a_hundred", "n_words < 100"),)
    )
    with pytest.raises(Exception, match="lacks a rule of policy 3"):
        quality.apply_policy(ledger, policy).collect()
    result_df = quality.apply_policy(
        quality.evaluate_rules(ledger, policy.rules), policy
    )
    assert collect_sorted(result_df.filter("NOT kept"), "doc_id") == [(1,), (2,), (10,)]


def test_filter_evaluates_udf_once_and_leaves_rows_unchanged(spark):
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                (None, GOOD_TEXT),
                (1, GOOD_TEXT),
                (1, GOOD_TEXT),
                (1, "short"),
                (2, None),
            ],
        ),
        "n_words",
    )
    filtered_df = quality.filter_by_policy(docs)
    assert (
        filtered_df.dtypes == docs.dtypes
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted(filtered_df, "doc_id", "text", "n_words") == [
        (None, GOOD_TEXT, "extra"),
        *[(1, GOOD_TEXT, "extra")] * 2,
    ]


def test_handles_empty_input(spark):
    assert (
        quality.compute_rule_ablations(
            quality.build_ledger(documents(spark, []))
        ).count()
        == 0
    )


def test_matches_reference_metrics_and_labels_on_sample_documents(spark, any_dir):
    result_df = quality_rules(spark, any_dir)
    docs = collect_sorted(
        spark.read.parquet(f"{any_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text in docs]
    assert collect_sorted(result_df, *METRIC_COLUMNS, "base_failed") == [
        (*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected
    ]
    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{any_dir}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        collect_sorted(
            labelled_df.filter("toxic = 0")
            .selectExpr("quality", "int(kept)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert (
        pass_rate_by_label[0] < 0.05
        and pass_rate_by_label[1] > 0.99
        and result_df.filter("kept AND base_failed").isEmpty()
    )
