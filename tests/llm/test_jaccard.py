import random

import pytest
from pyspark.sql.functions import col, concat, lit

from placelake.llm import jaccard
from placelake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_join,
)
from placelake.llm.queries import ngram_jaccard_join
from tests import by_hand
from tests.helpers import NO_BROADCAST_CONF, sort_rows, collect_sorted, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def reference_jaccard_join(rows, n=5, threshold=0.8):
    doc_words = [split_words(text) for _, text in rows]
    ngram_sets = [
        (
            {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}
            if words
            else set()
        )
        for words in doc_words
    ]
    edges = [
        (i, j)
        for i, a in enumerate(ngram_sets)
        for j, b in enumerate(ngram_sets[:i])
        if a
        and threshold * len(a) <= len(b) + 1
        and not a.isdisjoint(b)
        and len(a & b) / len(a | b) >= threshold
    ]
    result = []
    for component in by_hand.reference_components(range(len(rows)), edges):
        class_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        for i in component:
            n_duplicates = sum(doc_words[j] == doc_words[i] for j in component) - 1
            result.append(
                (rows[i][0], class_id, sum(i in edge for edge in edges), n_duplicates)
            )
    return sort_rows(result)


def apply_random_edits(text, seed, n_edits):
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (1.0, 0.9)]
)
def test_lsh_banding_meets_target_recall_with_minimum_bands(threshold, recall):
    n_bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    assert (
        1 - (1 - threshold**rows_per_band) ** n_bands
        >= recall
        > 1 - (1 - threshold**rows_per_band) ** (n_bands - 1)
    )
    assert n_bands * rows_per_band <= SimilarityConfig.max_hashes


def test_large_cluster_split_across_tiles_matches_brute_force(spark):
    base_text = generate_text(1, 250)
    chain_words = [f"w{i}" for i in range(400)]
    texts = [apply_random_edits(base_text, i, i % 7) for i in range(150)] + [
        " ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)
    ]
    texts += [generate_text(i, 60) for i in range(100, 140)] + [
        " ".join(chain_words[:n]) for n in (11, 12, 14)
    ]
    texts += [
        apply_random_edits(generate_text(2, 400), i, 1 if i % 5 else 9)
        for i in range(40)
    ]
    rows = list(zip(random.Random(2).sample(range(1000), len(texts)), texts))
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted(
            similarity_join(documents(spark, rows), SimilarityConfig(block_grams=3000))
        ) == reference_jaccard_join(rows)


@pytest.fixture
def travelled(monkeypatch):
    """Spy on ``jaccard._tiles`` to capture the texts that a join assigns to tiles for comparison."""
    original_tiles, captured_dfs = jaccard._tiles, []

    def spy_tiles(*args):
        captured_dfs.append(original_tiles(*args))
        return captured_dfs[0]

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    return captured_dfs


def test_prunes_texts_sharing_only_boilerplate_without_losing_matches(spark, travelled):
    def make_text_with_suffix(tag, n_words):
        return " ".join(
            [*(f"w{i}" for i in range(84)), *(f"{tag}-{i}" for i in range(n_words))]
        )

    # The shared passage has 80 n-grams. Adding 20 puts a text exactly at the threshold, and 21 just below it.
    related = list(
        enumerate(
            make_text_with_suffix(*args)
            for args in [("a", 0), ("b", 20), ("c", 30), ("c", 31), ("c", 31)]
        )
    )
    unrelated = [(i, make_text_with_suffix(i, 21)) for i in range(10, 3000)]
    actual = collect_sorted(similarity_join(documents(spark, related + unrelated)))
    assert actual == reference_jaccard_join(related) + [
        (i, i, 0, 0) for i, _ in unrelated
    ]
    assert actual[1] == (1, 0, 1, 0) and travelled[0].count() < 20


def test_links_dense_cluster_without_pairwise_comparison(spark, travelled):
    docs = spark.range(5000).select(
        col("id").alias("doc_id"),
        concat(lit(generate_text(1, 200)), "id").alias("text"),
    )
    assert set(
        collect_sorted(similarity_join(docs), "class_id", "n_links", "n_copies")
    ) == {(0, 4999, 0)}
    assert travelled[0].count() < 2 * 5000


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 100)
    long_text = generate_text(2, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, None),
        (11, " one "),
        (12, "one two"),
        (20, long_text),
        (21, apply_random_edits(long_text, 1, 90)),
    ]
    rows += [
        (None, text),
        (31, text),
        (31, text),
        (31, generate_text(3, 100)),
        (30, apply_random_edits(text, 1, 1)),
        (None, "alone"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "key", "digest", "class_id", "content"
    )
    assert collect_sorted(similarity_join(docs)) == reference_jaccard_join(rows)
    deduplicated_df = drop_near_duplicates(docs.union(docs))
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (None,),
        *((i,) for i in (*range(len(EDGE_CASE_TEXTS)), 10, 12, 20, 30, 31)),
    ]


def test_handles_empty_input(spark):
    assert similarity_join(documents(spark, [])).count() == 0


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    docs = collect_sorted(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted(
        ngram_jaccard_join(spark, data_dir)
    ) == reference_jaccard_join(docs)
