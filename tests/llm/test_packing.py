import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from placelake.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_into_pieces,
    lower_bound,
    pack_pieces,
)
from placelake.llm.queries import best_fit_packing, build_packing_manifest
from placelake.llm.tokenizer import DEFAULT_TOKENIZER_FILE
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def reference_pieces(docs, capacity=1024):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    pieces = []
    for (doc_id, _), encoding in zip(
        docs,
        tokenizer.encode_batch(
            [text or "" for _, text in docs], add_special_tokens=False
        ),
    ):
        ids = np.array([*encoding.ids, 2], "<u4")
        ends = sorted(range(len(ids), 0, -capacity))
        pieces += [
            (doc_id, i, start, end - start, zlib.crc32(ids[start:end]))
            for i, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    return sort_rows(pieces)


def validate_and_count_sequences(manifest, capacity=1024):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        manifest, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    return make_df(
        spark,
        "doc_id int, piece int, length int",
        [(i, 0, n) for i, n in enumerate(lengths)],
    )


def optimal_bin_count(lengths, capacity):
    @cache
    def solve_subset(items):
        if not items:
            return 1, 0
        candidates = ((*solve_subset(items - {item}), lengths[item]) for item in items)
        return min(
            (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            for n_bins, load, size in candidates
        )

    return solve_subset(frozenset(range(len(lengths))))[0]


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 7, 12, 30, 100])
        lengths = np.array(
            sorted(
                (rng.randint(1, capacity) for _ in range(rng.randint(1, 8))),
                reverse=True,
            )
        )
        bins = best_fit(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        assert (
            lengths.sum() / capacity
            <= lower_bound(lengths, capacity)
            <= optimal_bin_count(lengths, capacity)
        )
        assert optimal_bin_count(lengths, capacity) <= bins.max() + 1


def test_lower_bound_improves_on_volume_bound_and_best_fit_picks_tightest_bin():
    assert (
        lower_bound(np.array([51] * 10), 100),
        lower_bound(np.array([34] * 10), 100),
    ) == (10, 5)
    assert best_fit(np.array([7, 4, 4, 2]), 10).tolist() == [0, 1, 1, 1]


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(2)
    pieces = make_pieces_df(spark, [rng.randint(15, 60) for _ in range(3000)])
    baseline = pack_pieces(pieces, 100, pieces_per_partition=150, exchanges=0)
    repacked = pack_pieces(pieces, 100, pieces_per_partition=150)
    assert validate_and_count_sequences(
        repacked.pieces, 100
    ) < validate_and_count_sequences(baseline.pieces, 100)
    assert collect_sorted(
        repacked.pieces, "doc_id", "piece", "length"
    ) == collect_sorted(pieces)
    certificates = repacked.certificates.collect()
    assert max(row.attempt for row in certificates) > 0
    assert all(row.lower_bound <= row.n_sequences for row in certificates)


def test_certified_partitions_are_not_repacked(spark):
    packed = pack_pieces(make_pieces_df(spark, [51] * 40), 100, pieces_per_partition=10)
    assert set(collect_sorted(packed.certificates, "attempt", "certified")) == {
        (0, True)
    }


def test_packs_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, " a" * 1023),
        (52, " a" * 1024),
    ]
    manifest = build_packing_manifest(
        add_conflicting_columns(documents(spark, rows), "length", "piece", "offset")
    ).toArrow()
    assert collect_sorted(
        manifest, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == reference_pieces(rows)
    assert validate_and_count_sequences(manifest) == -(
        -sum(manifest["length"].to_pylist()) // 1024
    )


def test_handles_conflicting_columns_empty_input_and_oversized_pieces(spark):
    packed_df = pack_pieces(
        add_conflicting_columns(make_pieces_df(spark, [3]), "item", "lot", "OFFSET"), 10
    ).pieces
    assert collect_sorted(packed_df, "item", "lot", "offset") == [("extra", "extra", 0)]
    assert build_packing_manifest(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_pieces_df(spark, [11, None, 10]), 10)


def test_assembled_sequences_preserve_token_ids(spark):
    rows = [(i, generate_text(i, 7 * i)) for i in range(12)]
    actual = []
    for row in assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(documents(spark, rows), capacity=64), 64
        ).pieces
    ).collect():
        segments = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual += [
            (doc_id, zlib.crc32(segment))
            for doc_id, segment in zip(row.doc_ids, segments)
        ]
    assert sorted(actual) == sorted(
        (piece[0], piece[-1]) for piece in reference_pieces(rows, 64)
    )


def test_packs_sample_documents_within_one_percent_of_lower_bound(spark, any_dir):
    manifest = best_fit_packing(spark, any_dir).toArrow()
    docs = collect_sorted(
        spark.read.parquet(f"{any_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted(
        manifest, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == reference_pieces(docs)
    assert validate_and_count_sequences(manifest) <= 1.01 * lower_bound(
        manifest["length"].to_numpy(), 1024
    )
