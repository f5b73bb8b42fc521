"""Substring deduplication: remove long passages that appear in an earlier document, using fixed-block anchors.

A duplicate of ``2b - 1`` words fully contains one of the non-overlapping ``b``-word blocks of its source. So:

1. The blocks of all documents are indexed, and every rolling window of ``b`` words probes that index.
2. Each hit and its block are extended to the minimum length, at every alignment where this is their first full block.
   Extensions are grouped by fingerprint rather than compared pairwise, so cost is linear in a passage's occurrences.
3. Overlapping extensions that match an earlier document are merged into maximal repeats and removed.

Documents are partitioned into chunks and hashes into buckets, both of bounded size. A chunk emits a key at most twice,
batched with its other keys for that bucket, which prevents a common passage from causing task skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from placelake.llm.batches import (
    ddl_to_arrow_schema,
    to_binary_array,
    lookup_hashes,
    is_run_start,
    counts_to_offsets,
    concat_ranges,
)
from placelake.llm.rows import texts
from placelake.llm.words import TokenizedTexts

MIN_WORDS = 50
CHUNK_BYTES = 4 << 20

_CHUNKS_PER_BUCKET = 3
_ROW_BYTES = 16
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_KEY_BATCH_SCHEMA = "chunk bigint, bucket bigint, keys binary, doc_ids binary"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, end: bigint, source_id: bigint>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also appears in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``,
    ``n_removed`` and ``repeats``: maximal word ranges (end exclusive), each with the first document containing it.
    Words are split on ASCII whitespace and matched against the original input without normalization. Extensions are
    compared by a 63-bit fingerprint within a bounded bucket, so about one window in 10^13 is a false positive.

    A task needs about 40 times ``chunk_bytes`` of memory. Beyond a terabyte, scale it with the square root of the
    corpus size, so that a chunk still has many keys to batch for each bucket.

    Duplicates within a document or between rows with the same id are kept. Null ids sort last. Null text is treated
    as empty, long text is not truncated, empty input gives empty output, and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    text_df = texts(docs)
    n_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(parallelism, math.ceil(n_bytes / chunk_bytes))
    n_buckets = max(parallelism, n_chunks // _CHUNKS_PER_BUCKET)
    search = _DuplicateSubstringSearch(
        min_words,
        n_buckets,
        ddl_to_arrow_schema(_KEY_BATCH_SCHEMA),
        ddl_to_arrow_schema(_RESULT_SCHEMA),
    )
    chunks = text_df.withColumn(
        "chunk", pmod(xxhash64("doc_id", "text"), lit(n_chunks))
    ).groupBy("chunk")

    keys_df = chunks.applyInArrow(
        lambda chunk: search.blocks_and_windows(chunk), _KEY_BATCH_SCHEMA
    )
    hits_df = keys_df.groupBy("bucket").applyInArrow(
        lambda key_batches: search.probe(key_batches), _KEY_BATCH_SCHEMA
    )
    extensions_df = chunks.cogroup(hits_df.groupBy("chunk")).applyInArrow(
        lambda chunk, hits: search.extend(chunk, hits), _KEY_BATCH_SCHEMA
    )
    matches_df = extensions_df.groupBy("bucket").applyInArrow(
        lambda key_batches: search.match(key_batches), _KEY_BATCH_SCHEMA
    )
    return chunks.cogroup(matches_df.groupBy("chunk")).applyInArrow(
        lambda chunk, matches: search.cut(chunk, matches), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """The five search stages, in execution order. Keys shuffled to a bucket carry a flag in their lowest bit."""

    min_words: int
    n_buckets: int
    parcel_schema: pa.Schema
    result_schema: pa.Schema

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def blocks_and_windows(self, chunk: pa.Table) -> pa.Table:
        """Emit a chunk's distinct block keys, flagged, and the distinct keys of all its other windows."""
        words = TokenizedTexts(chunk["text"])
        starts, keys = self._anchor_keys(words)
        blocks = np.flatnonzero(
            (starts - words.first[words.row[starts]]) % self.block_words == 0
        )
        flagged_keys = keys << 1
        flagged_keys[blocks[np.unique(keys[blocks], return_index=True)[1]]] |= 1
        flagged_keys.sort()
        flagged_keys = flagged_keys[is_run_start(flagged_keys)]
        return self._parcels(
            chunk["chunk"][0].as_py(),
            flagged_keys >> 32,
            flagged_keys.astype(np.uint32),
        )

    def probe(self, key_batches: pa.Table) -> pa.Table:
        """Find the keys shared by a block and another window, and route them back to their chunks."""
        flagged_keys, chunk_ids, bucket_ids = _unpack_key_batches(
            key_batches, np.uint32
        )
        sorted_keys = np.sort(flagged_keys)
        # A block sorts after the windows with the same key.
        anchors = (
            sorted_keys[(sorted_keys & 1 == 1) & ~is_run_start(sorted_keys >> 1)] >> 1
        )
        is_hit = lookup_hashes(flagged_keys >> 1, anchors) >= 0
        return self._parcels(
            chunk_ids[is_hit], bucket_ids[is_hit], flagged_keys[is_hit] >> 1
        )

    def extend(self, chunk: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit each distinct hit extension with its minimum doc id in the chunk, flagged if a larger id also has it."""
        words = TokenizedTexts(chunk["text"])
        starts, keys = self._anchor_keys(words)
        anchors, _, bucket_ids = _unpack_key_batches(hits, np.uint32)
        hit_starts = starts[
            lookup_hashes(keys, np.sort(bucket_ids.astype(np.uint64) << 31 | anchors))
            >= 0
        ]
        windows = words.window_starts(self.min_words)
        windows = windows[
            words.covered(hit_starts - self.block_words + 1, self.block_words)[windows]
        ]
        keys = words.window_hashes(self.min_words)[windows] >> 1
        order = np.argsort(keys)
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        doc_ids = _ids(chunk)[words.row[windows[order]]]
        min_ids = np.minimum.reduceat(doc_ids, run_starts)
        max_ids = np.maximum.reduceat(doc_ids, run_starts)
        bucket_ids = (
            words.window_hashes(self.min_words, seed=1)[windows[order[run_starts]]]
            % self.n_buckets
        )
        flagged_keys = keys[order[run_starts]] << 1 | (min_ids < max_ids)
        output_order = np.lexsort((min_ids, bucket_ids))
        return self._parcels(
            chunk["chunk"][0].as_py(),
            bucket_ids[output_order],
            flagged_keys[output_order],
            min_ids[output_order],
        )

    def match(self, key_batches: pa.Table) -> pa.Table:
        """Route each extension's global minimum doc id to every chunk where it appears in a later document."""
        flagged_keys, chunk_ids, bucket_ids = _unpack_key_batches(
            key_batches, np.uint64
        )
        doc_ids = np.frombuffer(b"".join(key_batches["doc_ids"].to_pylist()), np.int64)
        unique_keys, inverse = np.unique(flagged_keys >> 1, return_inverse=True)
        min_ids = np.full(len(unique_keys), _NULL_ID_SENTINEL)
        np.minimum.at(min_ids, inverse, doc_ids)
        is_duplicate = (min_ids[inverse] < doc_ids) | (flagged_keys & 1 == 1)
        return self._parcels(
            chunk_ids[is_duplicate],
            bucket_ids[is_duplicate],
            flagged_keys[is_duplicate] >> 1,
            min_ids[inverse[is_duplicate]],
        )

    def cut(self, chunk: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge the matched extensions into maximal repeats and remove their words."""
        words = TokenizedTexts(chunk["text"])
        keys, _, _ = _unpack_key_batches(matches, np.uint64)
        order = np.argsort(keys)
        match_doc_ids = np.append(
            np.frombuffer(b"".join(matches["doc_ids"].to_pylist()), np.int64)[order],
            _NULL_ID_SENTINEL,
        )
        windows = words.window_starts(self.min_words)
        source_ids = match_doc_ids[
            lookup_hashes(
                words.window_hashes(self.min_words)[windows] >> 1, keys[order]
            )
        ]
        is_duplicate = source_ids < _ids(chunk)[words.row[windows]]
        is_removed = words.covered(windows[is_duplicate], self.min_words)
        columns = {
            "doc_id": chunk["doc_id"],
            "text": _remove_words(words, is_removed),
            "n_words": words.counts,
            "n_removed": words.count(is_removed),
            "repeats": self._chained(
                words, windows[is_duplicate], source_ids[is_duplicate]
            ),
        }
        return pa.table(columns, schema=self.result_schema)

    def _anchor_keys(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and key (bucket id plus 31 hash bits) of each block-sized window.

        A hash collision only costs an unnecessary extension.
        """
        starts = words.window_starts(self.block_words)
        hashes = words.window_hashes(self.block_words)[starts]
        return (
            starts,
            ((hashes >> 32) * self.n_buckets >> 32) << 31 | hashes & 0x7FFFFFFF,
        )

    def _chained(
        self, words: TokenizedTexts, windows: np.ndarray, source_ids: np.ndarray
    ) -> pa.Array:
        row = words.row[windows]
        run_starts = np.flatnonzero(
            is_run_start(windows - np.arange(len(windows)))
            | is_run_start(source_ids)
            | is_run_start(row)
        )
        start = windows[run_starts] - words.first[row[run_starts]]
        end = start + np.diff(run_starts, append=len(windows)) + self.min_words - 1
        repeats = pa.StructArray.from_arrays(
            [start, end, source_ids[run_starts]], ["start", "end", "source_id"]
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(words.count(windows[run_starts])), repeats
        )

    def _parcels(
        self,
        chunk_ids,
        bucket_ids: np.ndarray,
        keys: np.ndarray,
        doc_ids: np.ndarray | None = None,
    ) -> pa.Table:
        """Pack each run of keys with the same chunk and bucket into one row."""
        chunk_ids = np.broadcast_to(chunk_ids, len(keys))
        run_starts = np.flatnonzero(is_run_start(chunk_ids) | is_run_start(bucket_ids))
        offsets = np.append(run_starts, len(keys))
        packed_ids = (
            pa.nulls(len(run_starts))
            if doc_ids is None
            else to_binary_array(doc_ids, offsets)
        )
        columns = [
            chunk_ids[run_starts],
            bucket_ids[run_starts],
            to_binary_array(keys, offsets),
            packed_ids,
        ]
        return pa.table(columns, schema=self.parcel_schema)


def _unpack_key_batches(
    key_batches: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys in these batches, with the chunk id and bucket id of each."""
    keys = np.frombuffer(b"".join(key_batches["keys"].to_pylist()), key_type)
    counts = pc.binary_length(key_batches["keys"]).to_numpy() // keys.itemsize
    chunk_ids, bucket_ids = (
        np.repeat(key_batches[name].to_numpy().astype(np.int32), counts)
        for name in ("chunk", "bucket")
    )
    return keys, chunk_ids, bucket_ids


def _ids(chunk: pa.Table) -> np.ndarray:
    return chunk["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()


def _remove_words(words: TokenizedTexts, is_removed: np.ndarray) -> pa.Array:
    """Return the texts without the removed words and their trailing whitespace."""
    removed_indices = np.flatnonzero(is_removed)
    ends = np.minimum(
        np.append(words.start, len(words.data))[removed_indices + 1],
        words.bounds[words.row[removed_indices] + 1] - 1,
    )
    lengths = ends - words.start[removed_indices]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.start[removed_indices], lengths)] = False
    keep_mask[words.bounds[1:] - 1] = False
    sizes = (
        np.diff(words.bounds)
        - 1
        - np.bincount(words.row[removed_indices], lengths, len(words.counts)).astype(
            np.int64
        )
    )
    return to_binary_array(words.data[keep_mask], counts_to_offsets(sizes)).cast(
        pa.string()
    )
