"""Best-fit packing of documents into training sequences, with certified bounds and repacking.

Each bounded-size partition of pieces is packed by best-fit decreasing. Dual-feasible functions (Fekete and Schepers,
2001) give a lower bound on its sequence count; a partition that meets the bound is certified optimal and is final.
Partitions with an optimality gap keep their full sequences, and the remaining pieces are repartitioned and repacked.
Repacking uses only the lengths and does not move token ids.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from placelake.lake.scratch import materialize
from placelake.llm.batches import (
    ddl_to_arrow_schema,
    to_binary_array,
    map_text_batches,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)
from placelake.llm.rows import wrap_row, texts, unwrap_row
from placelake.llm.tokenizer import Encoder

CAPACITY = 1024
END_OF_DOCUMENT = 2
PIECES_PER_PARTITION = 100_000

_ENCODE_SLICE_BYTES = 2 << 20
_STAIRCASES = 32
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "item bigint, length bigint, sequence_id bigint, offset bigint, part bigint, n_bins bigint, bound bigint"
_PART_SHIFT, _ATTEMPT_SHIFT = 24, 56


@dataclass(frozen=True)
class PackingResult:
    """The ``pieces`` with their placements, and optimality ``certificates`` with one row per partition and attempt.

    A certificate has ``attempt``, ``part``, ``n_pieces``, ``n_sequences``, ``lower_bound`` and ``certified``.
    """

    pieces: DataFrame
    certificates: DataFrame


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32 values).
    Every piece except a document's first is full. A null or empty text yields the single token ``end_id``. Each row is
    treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = Encoder(tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        token_ids, token_counts = encoder.ids(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
            "<u4", copy=False
        )
        n_pieces = token_counts // capacity + 1
        doc_idx = segment_ids(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        end = token_counts[doc_idx] % capacity + 1 + piece_idx * capacity
        length = end.clip(max=capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": end - length,
            "length": length,
            "ids": to_binary_array(token_ids, counts_to_offsets(length)),
        }

    return map_text_batches(
        texts(docs), tokenize_batch, _PIECE_SCHEMA, _ENCODE_SLICE_BYTES
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    exchanges: int = 2,
) -> PackingResult:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, heuristically minimising the sequence count.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are passed through
    unless a new column has the same name. Duplicate rows are each placed, and empty input gives empty output.
    A repacked partition is accepted only if it saves a sequence; repacking stops when a round saves nothing, or after
    ``exchanges`` rounds.
    """
    partition_hash = xxhash64("doc_id", "piece")
    items = materialize(
        wrap_row(
            pieces,
            item=monotonically_increasing_id(),
            lot=partition_hash,
            length=col("length"),
        )
    )
    n_pending, n_valid = items.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pending:
        raise ValueError(
            f"{n_pending - n_valid} pieces do not have a length from 1 to {capacity}"
        )
    pending = items.selectExpr("item", "length", "lot", "item AS sequence_id")
    n_sequences = n_pending
    finalized, certificates = [], []
    for attempt in range(exchanges + 1):
        n_partitions = max(1, math.ceil(n_pending / pieces_per_partition))
        grouped = pending.withColumn("part", pmod("lot", lit(n_partitions))).groupBy(
            "part"
        )
        packed = materialize(
            grouped.applyInArrow(
                _make_partition_packer(capacity, attempt),
                f"{_PLACEMENT_SCHEMA}, is_full boolean",
            )
        )
        certificates.append(_build_certificates(packed, attempt))
        needs_repack = expr("n_bins > bound AND NOT is_full")
        is_first_piece = col("offset") == 0
        n_used, n_pending, n_pending_sequences = packed.agg(
            *map(
                count_if, (is_first_piece, needs_repack, needs_repack & is_first_piece)
            )
        ).first()
        if (
            attempt == exchanges
            or n_partitions == 1
            or n_pending == 0
            or n_used == n_sequences
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter(~needs_repack))
        # Repartition whole sequences so each new partition has a baseline sequence count to improve on.
        pending = packed.filter(needs_repack).selectExpr(
            "item", "length", "xxhash64(sequence_id) AS lot", "sequence_id"
        )
        n_sequences = n_pending_sequences
    placements = reduce(DataFrame.unionByName, finalized).select(
        "item", "sequence_id", "offset"
    )
    return PackingResult(
        unwrap_row(items.join(placements, "item"), "sequence_id", "offset"),
        reduce(DataFrame.unionByName, certificates),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sequences = packed_pieces.groupBy("sequence_id").agg(
        expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items in order to the fullest bin with enough free space."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask, n_bins, assignments = 0, 0, []
    for length in lengths.tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            assignments.append(bins_by_free_space[free_space].pop())
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, n_bins = capacity, n_bins + 1
            assignments.append(n_bins - 1)
        bins_by_free_space[free_space - length].append(assignments[-1])
        free_space_mask |= 1 << (free_space - length)
    return np.array(assignments, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function maps sizes so that any items that fit in a bin still fit; the mapped volume therefore
    gives a bound. Each threshold function is evaluated alone and composed with each staircase function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.arange(capacity // 2 + 1)
    # Items smaller than the threshold map to zero; items larger than capacity - threshold map to a full bin.
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, "right")
    n_full_bins = len(lengths) - counts_to_offsets(counts)[high]
    mappings = [(sizes, capacity)]
    for k in range(1, _STAIRCASES + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        mappings.append(
            (np.where(remainder == 0, sizes * k, steps * capacity), capacity * k)
        )
    volumes = (
        (counts_to_offsets(mapped_sizes * counts), bin_size)
        for mapped_sizes, bin_size in mappings
    )
    return max(
        int((n_full_bins - (volume[low] - volume[high]) // bin_size).max())
        for volume, bin_size in volumes
    )


def _make_partition_packer(capacity: int, attempt: int):
    schema = ddl_to_arrow_schema(f"{_PLACEMENT_SCHEMA}, is_full boolean")

    def pack_partition(items: pa.Table) -> pa.Table:
        items = items.sort_by(
            [("length", "descending"), ("lot", "ascending"), ("item", "ascending")]
        )
        lengths = items["length"].to_numpy().astype(np.int64)
        partition_id = items["part"][0].as_py()
        previous_bins = np.unique(items["sequence_id"].to_numpy(), return_inverse=True)[
            1
        ]
        bins = min(best_fit(lengths, capacity), previous_bins, key=np.max)
        loads = np.bincount(bins, lengths).astype(np.int64)
        bin_order = np.argsort(bins, kind="stable")
        offsets = np.empty_like(lengths)
        offsets[bin_order] = (
            counts_to_offsets(lengths[bin_order])[:-1]
            - counts_to_offsets(loads)[bins[bin_order]]
        )
        columns = {
            "item": items["item"],
            "length": lengths,
            "sequence_id": (attempt << _ATTEMPT_SHIFT)
            + (partition_id << _PART_SHIFT)
            + bins,
            "offset": offsets,
            "part": items["part"],
            "n_bins": np.full(len(bins), len(loads)),
            "bound": np.full(len(bins), lower_bound(lengths, capacity)),
            "is_full": loads[bins] == capacity,
        }
        return pa.table(columns, schema=schema)

    return pack_partition


def _build_certificates(packed: DataFrame, attempt: int) -> DataFrame:
    return (
        packed.groupBy("part", "n_bins", "bound")
        .count()
        .selectExpr(
            f"{attempt} AS attempt",
            "part",
            "count AS n_pieces",
            "n_bins AS n_sequences",
            "bound AS lower_bound",
            "n_bins = bound AS certified",
        )
    )
