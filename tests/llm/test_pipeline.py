"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and PII."""

from collections import Counter

import corpus_pipeline
from placelake.lake.scratch import materialize
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark):
    rows = [
        (i, generate_text(i, 120), "en", "web" if i < 64 else None, None)
        for i in range(80)
    ]
    injected_texts = [
        *EDGE_CASE_TEXTS,
        "SPAM " * 99,
        generate_text(1, 120),
        generate_text(2, 120) + " more",
        generate_text(90, 30_000) + " me@example.org",
    ]
    rows += [
        (100 + i, text, None, "web", 0) for i, text in enumerate(injected_texts)
    ] + [rows[5], (None, *rows[6][1:])]
    docs = add_conflicting_columns(
        make_df(spark, SCHEMA, rows), "n_words", "key", "spans", "slot", "length"
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = outputs
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    assert filtered_df.count() == 85
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (i,) for i in (*range(80), 111)
    ]
    expected_texts = [
        text.replace("me@example.org", "[EMAIL]")
        for _, text in collect_sorted(deduplicated_df, "doc_id", "text")
    ]
    assert [
        row[1:] for row in collect_sorted(redacted_df, "doc_id", "text", "n_chars")
    ] == [(text, len(text)) for text in expected_texts]
    assert Counter(source for (source,) in collect_sorted(mixed_df, "source")) == {
        None: 16,
        "web": 54,
    }
    assert collect_sorted(packed_df.filter("piece = 0"), "doc_id") == collect_sorted(
        mixed_df, "doc_id"
    )


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
